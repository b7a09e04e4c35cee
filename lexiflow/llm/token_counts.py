"""Token counts per document without building token ids.

A tokenizer of the supported kind never merges across white space, so a text's
count is the sum over its white-space separated pre-tokens. Each distinct
pre-token of the corpus is encoded once; documents hold how often they use it.

The most frequent pre-tokens, a bounded number of bounded length, are sent to every
task and added up where the text is read. Only the rest is joined by a shuffle, so a
word that every text uses never becomes a hot join key. In text without spaces a
pre-token can be a whole line; such long ones are always joined.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexiflow.llm.text import blocks, tokenizer
from lexiflow.session import freeze

#: Frequent pre-tokens sent to every task, at most, and the characters that one of them has at most.
FREQUENT, LONGEST = 300_000, 64


def _pretokens(text: str | None) -> list[str]:
    """Pieces between spaces, tabs and line feeds; other white space stays inside a piece."""
    return text.replace("\n", " ").replace("\t", " ").split(" ") if text else []


def _corpus_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        texts = batch.text.tolist()
        for start, end in blocks(texts, 16 << 20):
            counts = Counter()
            for text in texts[start:end]:
                counts.update(_pretokens(text))
            counts.pop("", None)
            if counts:
                yield pd.DataFrame({"pretoken": list(counts), "n": list(counts.values())})


def _piece_counts(definition: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = tokenizer(definition)
        for batch in batches:
            words, sizes = batch.pretoken.tolist(), []
            for start, end in blocks(words):
                sizes += [len(e) for e in encoder.encode_batch_fast(words[start:end], add_special_tokens=False)]
            yield pd.DataFrame({"pretoken": words, "n": batch.n, "pieces": sizes})

    return run


def _document_counts(frequent):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pieces = frequent.value
        for batch in batches:
            texts = batch.text.tolist()
            for start, end in blocks(texts, 4 << 20):
                rows = []
                for i in range(start, end):
                    known = 0
                    counts = Counter(_pretokens(texts[i]))
                    counts.pop("", None)
                    row, doc_id = len(rows), batch.doc_id.iloc[i]
                    rows.append(None)
                    for word, n in counts.items():
                        size = pieces.get(word)
                        if size is None:
                            rows.append((doc_id, None, n, word))
                        else:
                            known += n * size
                    # A key that is no pre-token and differs by document keeps these rows spread out.
                    rows[row] = (doc_id, len((texts[i] or "").encode("utf-8", "surrogatepass")), known, f" {doc_id}")
                yield pd.DataFrame(rows, columns=["doc_id", "n_bytes", "n", "pretoken"]).astype({"n_bytes": "Int64"})

    return run


def count_tokens(docs: DataFrame, definition: str, frequent: int = FREQUENT) -> DataFrame:
    """``(doc_id, n_bytes, n_tokens)`` for every row of ``docs(doc_id, text)``.

    ``definition`` is the JSON text of a tokenizer that neither merges across nor
    emits white space. Special strings inside texts count as the tokenizer treats
    them; none are added. A null text counts as empty: zero bytes and tokens.
    ``doc_id`` must be unique and not null. Further columns are ignored.
    """
    docs = docs.select("doc_id", "text")
    totals = docs.mapInPandas(_corpus_counts, "pretoken string, n long").groupBy("pretoken").agg(F.sum("n").alias("n"))
    pieces = freeze(totals.mapInPandas(_piece_counts(definition), "pretoken string, n long, pieces long"))

    # Eighths of a doubling: at most some five hundred classes of frequency, whatever the corpus.
    level, short = F.floor(8 * F.log2("n")), pieces.filter(F.length("pretoken") <= LONGEST)
    lowest, room = float("inf"), frequent
    for least, size in sorted(((r[0], r[1]) for r in short.groupBy(level).count().collect()), reverse=True):
        room -= size
        if room < 0:
            break
        lowest = least
    known = {}
    if lowest < float("inf"):
        head = short.filter(level >= int(lowest)).select("pretoken", "pieces").toPandas()
        known = dict(zip(head.pretoken, head.pieces.tolist()))
    sent = docs.sparkSession.sparkContext.broadcast(known)

    parts = docs.mapInPandas(_document_counts(sent), "doc_id long, n_bytes long, n long, pretoken string")
    joined = parts.join(pieces.select("pretoken", "pieces"), "pretoken", "left")
    return joined.groupBy("doc_id").agg(
        F.max("n_bytes").alias("n_bytes"), F.sum(F.col("n") * F.coalesce("pieces", F.lit(1))).alias("n_tokens"))
