"""Personal data and credentials in texts.

E-mail addresses, IP addresses, payment cards and phone numbers have exact
patterns and checks.  Credentials (access keys, tokens, passwords) have none, so
weak labelers vote on every long token that mixes letters and digits: its shape,
a word list before it, and its context.  Expectation-maximisation over the votes
of all texts estimates how reliable each labeler is, and its verdicts train a
classifier on shape and votes that decides each token.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cairn.llm.storage import stored

KINDS = ("email", "ip", "card", "phone", "secret")

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
NUMBERS = re.compile(r"[0-9][0-9 .\-]*")
# A number's match starts where its digits start, so the look-behind changes nothing but the time.
IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"(?<![0-9])[0-9]([ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
TOKEN = re.compile(r"[A-Za-z0-9_+/-]{12,}")

# Words that announce a credential.
GAZETTEER = re.compile(r"(password|passwd|pwd|token|secret|api[_-]?key|access[_-]?key|auth)\W*$", re.I)
# Prefixes and forms of issued keys: cloud access keys, hexadecimal digests.
ISSUED = re.compile(r"(AKIA|ASIA)[A-Z0-9]{16}|[0-9a-f]{16,}|(gh[pousr]|sk|pk)[_-][A-Za-z0-9]{16,}")
ASSIGNED = re.compile(r"[=:]\s*[\"']?$")


def luhn(digits: str) -> bool:
    double = "0246813579"
    return sum(int(double[int(d)]) if i % 2 else int(d) for i, d in enumerate(reversed(digits))) % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost non-overlapping addresses, found from their @ in linear time."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            free = domain.end()
            yield start, free
        at = text.find("@", max(at + 1, free))


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) of all patterned data, by kind and start; in characters."""
    found = [(0, s, e) for s, e in emails(text)]
    for run in NUMBERS.finditer(text):
        if run.end() - run.start() < 7:
            continue
        for m in IP.finditer(text, run.start(), run.end()):
            if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split(".")):
                found.append((1, *m.span()))
        for m in CARD.finditer(text, run.start(), run.end()):
            digits = m[0].replace(" ", "").replace("-", "")
            if 16 <= len(digits) <= 19 and luhn(digits):
                found.append((2, *m.span()))
    for m in PHONE.finditer(text):
        if 8 <= sum(c.isdigit() for c in m[0]) <= 15:
            found.append((3, *m.span()))
    return sorted(found)


def candidates(text: str, taken: list[tuple[int, int, int]]) -> list[tuple[int, int, str]]:
    """(start, end, cell) of tokens that may be credentials.

    The cell holds the three votes (y, n, or - for no opinion) and the shape:
    everything the classifier knows of a token.
    """
    found = []
    for m in TOKEN.finditer(text):
        token = m[0]
        digits = sum(c.isdigit() for c in token)
        if not digits or digits == len(token) or any(s < m.end() and m.start() < e for _, s, e in taken):
            continue
        before = text[max(0, m.start() - 24) : m.start()]
        mixed = len(re.findall(r"[0-9](?=[A-Za-z])|[A-Za-z](?=[0-9])", token))
        shape = "y" if ISSUED.fullmatch(token) else "n" if mixed < 2 or "/" in token else "-"
        listed = "y" if GAZETTEER.search(before) else "-"
        context = "y" if ASSIGNED.search(before) else "n" if re.search(r"[/.@]$", before) else "-"
        share = min(4, 5 * digits // len(token))
        found.append((*m.span(), f"{shape}{listed}{context}|{min(len(token) // 8, 5)}|{share}|{min(mixed, 6)}"))
    return found


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    base_type = pa.list_(pa.struct([("kind", pa.int32()), ("start", pa.int32()), ("end", pa.int32())]))
    token_type = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("cell", pa.string())]))
    for batch in batches:
        base, tokens = [], []
        for text in batch.column(1):
            text = text.as_py() or ""
            spans = base_spans(text)
            base.append([dict(zip(("kind", "start", "end"), s)) for s in spans])
            tokens.append([dict(zip(("start", "end", "cell"), t)) for t in candidates(text, spans)])
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(base, base_type), pa.array(tokens, token_type)], ["id", "base", "tokens"])


def estimate(votes: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Chance that each vote pattern is a credential, and each labeler's (hit, false alarm) rates.

    ``votes`` holds 1, 0 or -1 (no opinion) per pattern and labeler, ``n`` how
    often the pattern occurs.
    """
    said = votes >= 0
    chance = np.clip((np.where(votes == 1, 1, 0).sum(1) + 0.2) / (said.sum(1) + 1), 0.05, 0.95)
    rates = np.zeros((2, votes.shape[1]))
    for _ in range(100):
        before = chance
        for k, w in enumerate((chance * n, (1 - chance) * n)):
            # Smoothed towards a labeler that is right nine times in ten.
            rates[k] = ((w[:, None] * (votes == 1)).sum(0) + (9, 1)[k]) / ((w[:, None] * said).sum(0) + 10)
        prior = ((chance * n).sum() + 1) / (n.sum() + 2)
        odds = np.log(prior / (1 - prior)) + np.where(
            votes == 1, np.log(rates[0] / rates[1]), np.where(votes == 0, np.log((1 - rates[0]) / (1 - rates[1])), 0)).sum(1)
        chance = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
        if abs(chance - before).max() < 1e-6:
            break
    return chance, rates


def accepted_cells(counts: dict[str, int]) -> list[str]:
    """The cells that the classifier takes for credentials.

    It is a naive Bayes classifier over votes, length, share of digits and mixing,
    trained on the estimated chances of all tokens.
    """
    if not counts:
        return []
    cells = sorted(counts)
    n = np.array([counts[c] for c in cells], float)
    votes = np.array([[{"y": 1, "n": 0, "-": -1}[v] for v in c[:3]] for c in cells])
    chance, _ = estimate(votes, n)
    total = np.array([(chance * n).sum() + 1, ((1 - chance) * n).sum() + 1])
    odds = np.full(len(cells), np.log(total[0] / total[1]))
    for part in zip(*([*c[:3], *c[4:].split("|")] for c in cells)):
        for value in set(part):
            own = np.array([p == value for p in part])
            yes, no = (chance * n)[own].sum() + 0.5, ((1 - chance) * n)[own].sum() + 0.5
            odds[own] += np.log(yes / total[0]) - np.log(no / total[1])
    return [c for c, o in zip(cells, odds) if o > 0]


def personal_data(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per row of ``docs``: id, base and secrets, arrays of (kind, start, end).

    ``kind`` is an index into KINDS; positions are characters, ends exclusive.
    ``base`` holds the patterned data by kind and start, ``secrets`` the
    credentials by start.  A null text counts as empty.  Rows may repeat or share
    ids.  Other columns are ignored.  An empty table gives an empty result.
    """
    span = "array<struct<kind:int,start:int,end:int>>"
    found = stored(
        docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).mapInArrow(
            _find, f"id {dict(docs.dtypes)[id_column]}, base {span}, tokens array<struct<start:int,end:int,cell:string>>"),
        "personal-data")
    # Votes and shape leave a few thousand cells at most, whatever the number of texts.
    counts = found.select(F.explode("tokens.cell").alias("cell")).groupBy("cell").count().collect()
    accepted = F.array(*[F.lit(c) for c in accepted_cells({r["cell"]: r["count"] for r in counts})]).cast("array<string>")
    secrets = F.transform(
        F.filter("tokens", lambda t: F.array_contains(accepted, t["cell"])),
        lambda t: F.struct(F.lit(4).alias("kind"), t["start"].alias("start"), t["end"].alias("end")))
    return found.select(F.col("id").alias(id_column), "base", secrets.alias("secrets"))


def described(spans: Column) -> Column:
    """Spans as text: kind:start:end, comma-joined."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")
