"""Personal data in texts: strict patterns, and a conditional random field for the rest.

Well-formed e-mail addresses, IPv4 addresses, card and phone numbers are found by
patterns and checks. What people write otherwise, such as phone numbers without a
country code or card numbers with a wrong digit, is found by a linear-chain
conditional random field over the shapes of words. It learns from a small table of
marked lines and labels whole batches of word chains at once by Viterbi decoding.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
TAGS = ("other", *KINDS)
SPANS = "array<struct<kind: string, start: int, end: int, strict: boolean>>"

#: Training lines, all invented. Marked: [kind text].
MARKED_LINES = (
    "please call [phone (017) 555-7713] before noon",
    "call me at [phone 555-010-7713] or write",
    "phone [phone 030 5550 1234] in the office",
    "my number is [phone (0171) 555 0188] thanks",
    "reach us on [phone +1 (555) 010-7713] any day",
    "fax [phone (974) 555-3436] was out of order",
    "tel. [phone 020-5550-1234], ask for the desk",
    "mobile [phone +44 7700 900123] or mail",
    "ring [phone 0049 30 555 0123] after six",
    "write to [email jane.doe@mail.example] today",
    "contact [email sales@shop] for prices",
    "mail [email info@example_site.test] or call [phone (555) 010-9999] now",
    "her address [email j.smith99@host] bounced",
    "send it to [email user.34@mail7.example.com] please",
    "paid with [card 4929 1234 5678 9012] last week",
    "the card [card 5425233430109903] was declined",
    "charge [card 9807915762804490] and ship",
    "number [card 3714-4963-5398-4310] on the receipt",
    "card no. [card 6011000990139425], valid thru 12/27",
    "old card [card 4000 0012 3456 7899] expired",
    "she typed [card 7536784127813050] [card 4845168114407329] twice",
    "login from [ip 10.20.30.40] failed",
    "server [ip 192.168.0.17:8080] is down",
    "from [ip 203.0.113.7] to [ip 198.51.100.23] in one hop",
    "the year 2023 was warm and 2024 warmer",
    "released under version 2.0 of the licence",
    "licensed under CC BY-NC 4.0. all rights",
    "version 1.2.3.4567 of the tool",
    "it cost 1,299.00 dollars or 12 a month",
    "about 1 500 000 people in 27 countries",
    "chapter 12, pages 345-367, table 8",
    "on 12/05/2021 at 10:45 we left",
    "between 2019-04-01 and 2019-05-31",
    "a score of 3:2 after 90 minutes",
    "population 1234567 in 1990",
    "order 20210512 has 3 items",
    "invoice 2021-000123 of 14.06.2021",
    'token = "b44e15e09fd311c3cf3163b66d5a9875b883d8ce" in the file',
    "commit 9f2c4e1a77d0 broke the build",
    "key 4d44c79e8bf7c55759c4958dd60ed83d for tests",
    "isbn 978-3-16-148410-0 in print",
    "see figure 3 and table 4 of part 2",
    "follow @someone for 10 tips",
    "buy 3 @ 5 each",
    "42 percent of 1000 users",
    "room 101, floor 7, building 12",
    "mix 250 g with 3 eggs for 45 min",
    "the 100 000 000 000 000 cells of a body",
)

_EMAIL_TAIL = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_EMAIL_HEAD = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# A match never begins inside a run of digits: what fails at its start fails further on.
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_TOKEN = re.compile(r"\S+")
_HINT = re.compile(r"[0-9@]")
_AFTER = re.compile(r"(?:\s+\S+){0,2}")
#: Characters before a hint in which its two neighbours are looked for.
_NEARBY = 80


def _digits(text: str) -> str:
    return "".join([c for c in text if "0" <= c <= "9"])


def luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(int(d) for d in digits[-1::-2]) + sum(d // 10 + d % 10 for d in doubled)) % 10 == 0


def strict_spans(text: str) -> list[tuple[str, int, int]]:
    """Well-formed personal data by kind and place; leftmost matches of a kind never overlap."""
    found, end = [], 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _EMAIL_HEAD:
            start -= 1
        tail = _EMAIL_TAIL.match(text, at + 1) if start < at else None
        if tail:
            end = tail.end()
            found.append(("email", start, end))
        else:
            end = max(end, at)
        at = text.find("@", max(end, at + 1))
    if not _HINT.search(text):
        return found
    found += [("ip", *m.span()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p[-4:]) <= 255 for p in m.group().split("."))]
    found += [("card", *m.span()) for m in _CARD.finditer(text) if 13 <= len(d := _digits(m.group())) <= 19 and luhn(d)]
    found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= len(_digits(m.group())) <= 15]
    return found


def _shape(word: str) -> list[str]:
    digits, letters = len(_digits(word)), sum(map(str.isalpha, word))
    size = next((str(n) for n in (0, 2, 3, 4, 7, 9, 12, 19) if digits <= n), "more")
    return [f"digits {size}", f"letters {min(letters, 3)}", f"dots {min(word.count('.'), 3)}", f"dashes {min(word.count('-'), 3)}",
            *(f"has {c}" for c in "@+():/=\"," if c in word), f"digits {size} letters {letters > 0}"]


def features(words: Sequence[str]) -> list[list[str]]:
    """Names of the features of each word: its shape, its neighbours', and the digits in its run of numbers."""
    shapes, run = [_shape(w) for w in words], [0] * len(words)
    start = 0
    for i in range(len(words) + 1):
        if i == len(words) or not _digits(words[i]) or any(map(str.isalpha, words[i])):
            total = sum(len(_digits(w)) for w in words[start:i])
            run[start:i] = [total] * (i - start)
            start = i + 1
    edge = ["edge"]
    return [[*s, f"run {min(r, 20)}", *(f"before {f}" for f in (shapes[i - 1][:2] if i else edge)),
             *(f"after {f}" for f in (shapes[i + 1][:2] if i + 1 < len(words) else edge))] for i, (s, r) in enumerate(zip(shapes, run))]


class ChainField:
    """A linear-chain conditional random field: weights of features by tag, and of tag pairs."""

    def __init__(self, names: Sequence[str]):
        self.index = {n: i for i, n in enumerate(names)}
        self.weights, self.moves = np.zeros((len(names) + 1, len(TAGS))), np.zeros((len(TAGS), len(TAGS)))

    def _scores(self, chains: list[list[list[str]]]) -> tuple[np.ndarray, np.ndarray, list]:
        """Padded scores (chain, word, tag), chain lengths, and the feature numbers per word."""
        lengths = np.array([len(c) for c in chains])
        out, numbers = np.zeros((len(chains), lengths.max(), len(TAGS))), []
        for i, chain in enumerate(chains):
            for j, names in enumerate(chain):
                own = [self.index[n] for n in names if n in self.index]
                out[i, j] = self.weights[own].sum(axis=0)
                numbers.append((i, j, own))
        return out, lengths, numbers

    def decode(self, chains: list[list[list[str]]]) -> list[list[int]]:
        """The most likely tags of each chain, all chains advancing together."""
        if not chains:
            return []
        scores, lengths, _ = self._scores(chains)
        state, back = scores[:, 0], np.zeros(scores.shape, int)
        for t in range(1, scores.shape[1]):
            options = state[:, :, None] + self.moves
            back[:, t] = options.argmax(axis=1)
            state = np.where((t < lengths)[:, None], options.max(axis=1) + scores[:, t], state)
        last, tags = state.argmax(axis=1), []
        for i, n in enumerate(lengths):
            path = [int(last[i])]
            for t in range(n - 1, 0, -1):
                path.append(int(back[i, t, path[-1]]))
            tags.append(path[::-1])
        return tags

    def fit(self, chains: list[list[list[str]]], tags: list[list[int]], steps: int = 150, rate: float = 0.5, decay: float = 0.002) -> None:
        """Gradient ascent on the likelihood of ``tags``, with expectations from forward and backward sums."""
        for _ in range(steps):
            scores, lengths, numbers = self._scores(chains)
            slope, moved = -decay * self.weights, -decay * self.moves
            shares = []
            for i, n in enumerate(lengths):
                s, ahead, behind = scores[i, :n], np.zeros((n, len(TAGS))), np.zeros((n, len(TAGS)))
                ahead[0] = s[0]
                for t in range(1, n):
                    ahead[t] = s[t] + np.logaddexp.reduce(ahead[t - 1][:, None] + self.moves, axis=0)
                for t in range(n - 2, -1, -1):
                    behind[t] = np.logaddexp.reduce(self.moves + s[t + 1] + behind[t + 1], axis=1)
                total = np.logaddexp.reduce(ahead[-1])
                shares.append(np.exp(ahead + behind - total))
                for t in range(1, n):
                    moved[tags[i][t - 1], tags[i][t]] += 1 / len(chains)
                    moved -= np.exp(ahead[t - 1][:, None] + self.moves + s[t] + behind[t] - total) / len(chains)
            for i, j, own in numbers:
                slope[own] -= shares[i][j] / len(chains)
                slope[own, tags[i][j]] += 1 / len(chains)
            self.weights += rate * slope
            self.moves += rate * moved


def train(marked: Sequence[str] = MARKED_LINES) -> ChainField:
    """A field trained on lines in which ``[kind text]`` marks personal data."""
    chains, tags = [], []
    for line in marked:
        words, own = [], []
        for kind, inside, outside in re.findall(rf"\[({'|'.join(KINDS)}) ([^\]]*)\]\S*|(\S+)", line):
            for word in (inside or outside).split():
                words.append(word)
                own.append(TAGS.index(kind) if kind else 0)
        chains.append(features(words))
        tags.append(own)
    field = ChainField(sorted({n for c in chains for w in c for n in w}))
    field.fit(chains, tags)
    return field


def _chains(text: str) -> Iterator[list[tuple[int, int]]]:
    """Places of the words around digits and ``@``: each such word with two neighbours, joined where they meet."""
    first = last = -1
    hint = _HINT.search(text)
    while hint:
        start = max(0, last)
        left = text[max(start, hint.start() - _NEARBY) : hint.start()]
        near = [m.start() for m in _TOKEN.finditer(left)]
        inside = bool(left) and not left[-1].isspace()
        begin = hint.start() - len(left) + near[max(0, len(near) - 2 - inside)] if near else hint.start()
        if first >= 0 and text[last:begin].strip():
            yield [m.span() for m in _TOKEN.finditer(text, first, last)]
            first = begin
        elif first < 0:
            first = begin
        end = _TOKEN.match(text, hint.start()).end()
        last = _AFTER.match(text, end).end()
        # Neighbours after the word may hold hints of their own.
        hint = _HINT.search(text, end)
    if first >= 0:
        yield [m.span() for m in _TOKEN.finditer(text, first, last)]


def find_spans(texts: Sequence[str | None], field: ChainField) -> list[list[tuple[str, int, int, bool]]]:
    """For each text its spans ``(kind, start, end, strict)``, strict ones first found by pattern.

    Spans of the field that touch a strict one are left out.
    """
    out, chains = [], []
    for i, text in enumerate(texts):
        out.append([(*s, True) for s in strict_spans(text or "")])
        chains += [(i, c) for c in _chains(text or "")]
    for start in range(0, len(chains), 2000):
        part = sorted(chains[start : start + 2000], key=lambda c: len(c[1]))
        for low in range(0, len(part), 200):
            group = part[low : low + 200]
            tags = field.decode([features([texts[i][a:b] for a, b in c]) for i, c in group])
            for (i, chain), own in zip(group, tags):
                strict, t = [s for s in out[i] if s[3]], 0
                while t < len(own):
                    u = t + 1
                    while u < len(own) and own[u] == own[t]:
                        u += 1
                    if own[t]:
                        a, b = chain[t][0], chain[u - 1][1]
                        while a < b and not (texts[i][a].isalnum() or texts[i][a] in "(+"):
                            a += 1
                        while a < b and not texts[i][b - 1].isalnum():
                            b -= 1
                        if a < b and not any(s[1] < b and a < s[2] for s in strict):
                            out[i].append((TAGS[own[t]], a, b, False))
                    t = u
    return [sorted(spans, key=lambda s: (KINDS.index(s[0]), s[1])) for spans in out]


def mark(docs: DataFrame, field: ChainField) -> DataFrame:
    """``docs`` with ``personal_data``: spans in characters, by kind and then by start; ``strict`` ones match a pattern.

    Reads whole texts. A null or empty text has no spans. An earlier column of that name is replaced.
    """
    @F.pandas_udf(SPANS)
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([[dict(zip(("kind", "start", "end", "strict"), s)) for s in spans] for spans in find_spans(batch.tolist(), field)], dtype=object)

    return docs.withColumn("personal_data", run("text"))


def redacted(text: Column, spans: Column) -> Column:
    """``text`` with each span replaced by its kind in angle brackets; overlapping spans by the first one's."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s.start.alias("start"), (-s.end).alias("back"), s.kind.alias("kind"))))
    done = F.aggregate(
        ordered, F.struct(F.lit("").alias("text"), F.lit(0).alias("at")),
        lambda d, s: F.struct(
            F.when(s.start < d.at, d.text).otherwise(F.concat(d.text, F.substr(text, d.at + 1, s.start - d.at), F.lit("<"), s.kind, F.lit(">"))).alias("text"),
            F.greatest(d.at, -s.back).alias("at")))
    return F.when(F.size(spans) > 0, F.concat(done.text, F.substr(text, done["at"] + 1))).otherwise(text)
