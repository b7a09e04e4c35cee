import pytest

from lexiflow.plans import messages
from lexiflow.sources import labelled

from helpers import duck, duck_rows, rows_of


def raw(spark, values):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], "line_id long, value string")


def test_label_test_and_split(spark):
    values = ["ham,a, b", 'spam,"x, y",,,', "ham,", "hammer,t", "junk,has spam", "v1,v2", "Ham,x", "", "spam"]
    got = sorted((r["label"], r["text"]) for r in labelled.labelled_text_scan(raw(spark, values)).collect())
    assert got == sorted(
        [("ham", "a, b"), ("spam", '"x, y",,,'), ("ham", ""), ("hammer", "t"), ("junk", "has spam")]
    )
    bad = [r["value"] for r in labelled.malformed_lines(raw(spark, values)).collect()]
    assert bad == ["spam"]


def test_malformed_line_can_fail_the_job(spark):
    df = labelled.labelled_text_scan(raw(spark, ["ham,ok", "spam"]), on_malformed="error")
    with pytest.raises(Exception, match="without a comma"):
        df.collect()


def test_split_without_label_test(spark):
    got = sorted(tuple(r) for r in labelled.split_label_text(raw(spark, ["a,b,c", ",", "none"])).collect())
    assert got == [(0, "a", "b,c"), (1, "", "")]


def test_text_source_reads_lines(spark, scratch):
    path = f"{scratch}/lines.txt"
    with open(path, "w", encoding="utf-8") as f:
        f.write("ham,héllo\nspam,win\n")
    got = sorted(r["value"] for r in labelled.read_text_lines(spark, path).collect())
    assert got == ["ham,héllo", "spam,win"]


SQL_JOBS = [
    (messages.regex_filter, messages.REGEX_FILTER_SQL),
    (messages.split_label_text, messages.SPLIT_LABEL_TEXT_SQL),
    (messages.labelled_text_scan, messages.LABELLED_ROWS_SQL),
    (messages.malformed_line_quarantine, messages.MALFORMED_LINES_SQL),
    (messages.label_filter, messages.SPAM_ROWS_SQL),
    (messages.label_distribution, messages.LABEL_COUNTS_SQL),
    (messages.union_all, messages.HAM_AND_SPAM_ROWS_SQL),
    (messages.label_index, messages.LABEL_INDEX_SQL),
    (messages.tokenize, messages.TOKENS_SQL),
    (messages.term_vocabulary, messages.TERM_STATISTICS_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_JOBS)
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_message_jobs_match_sql(spark, data_root, job, sql, which):
    data_dir = f"{data_root}/{which}"
    assert rows_of(job(spark, data_dir)) == duck_rows(duck(data_dir), sql)


def test_spam_top_words_laws(spark, sf0001):
    top = messages.spam_top_words(spark, sf0001).collect()
    assert [r["rank"] for r in top] == list(range(1, len(top) + 1))
    assert all(a["frequency"] >= b["frequency"] for a, b in zip(top, top[1:]))
