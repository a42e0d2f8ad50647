"""Exact duplicates: the owner of every text, kept in Patricia tries.

Texts go to partitions by length and SHA-256, where they are inserted byte by byte
into tries whose terminal nodes hold the owner: the row that stays.  So texts
count as equal only if all their bytes are.

* Each task first inserts the texts that it reads, so a text with any number of
  copies leaves it about once.  Beyond a bound of memory, the heaviest subtree is
  handed on and forgotten; its texts may come again, as owners can be merged.
* Behind the shuffle, texts arrive sorted by length and digest.  A subtree is
  complete, and leaves memory, as soon as the next digest comes.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cairn.llm.storage import stored
from cairn.operators.joins import bounded_broadcast

WHITE_SPACE = " \t\n\x0b\x0c\r"
TRIE_BYTES = 64 << 20
# What a node takes besides its bytes.
NODE_BYTES = 400

# The original length, the id and how many rows share the text.
Owner = tuple[int, int | None, int]


def merged(a: Owner | None, b: Owner) -> Owner:
    """The owner of both: the longer original stays, then the smaller id; a null id comes last."""
    if a is None:
        return b
    rank = [(-x[0], x[1] is None, x[1] or 0) for x in (a, b)]
    return (*(a if rank[0] <= rank[1] else b)[:2], a[2] + b[2])


def shared_length(a: bytes, b: bytes) -> int:
    """How many first bytes two strings share."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


class Node:
    __slots__ = ("children", "label", "owner")

    def __init__(self, label: bytes, owner: Owner | None = None):
        self.label, self.owner = label, owner
        self.children: dict[int, Node] = {}


class Trie:
    """A compressed radix trie from byte strings to their owners."""

    def __init__(self) -> None:
        self.top = Node(b"")
        self.held = 0

    def insert(self, text: bytes, owner: Owner) -> None:
        node, at = self.top, 0
        while at < len(text):
            child = node.children.get(text[at])
            if child is None:
                node.children[text[at]] = Node(text[at:], owner)
                self.held += len(text) - at + NODE_BYTES
                return
            if not text.startswith(child.label, at):
                n = shared_length(child.label, text[at:])
                upper = Node(child.label[:n])
                child.label = child.label[n:]
                upper.children[child.label[0]] = child
                node.children[text[at]] = child = upper
                self.held += NODE_BYTES
            node, at = child, at + len(child.label)
        node.owner = merged(node.owner, owner)

    def drain(self) -> Iterator[tuple[bytes, Owner]]:
        """All texts with their owners; the trie is empty afterwards."""
        yield from _terminals(self.top, b"")
        self.top, self.held = Node(b""), 0

    def spill(self) -> Iterator[tuple[bytes, Owner]]:
        """The texts of the heaviest subtree below the top, which is then gone."""
        sizes = {first: _weight(child) for first, child in self.top.children.items()}
        first = max(sizes, key=sizes.__getitem__)
        self.held -= sizes[first]
        yield from _terminals(self.top.children.pop(first), b"")


def _terminals(top: Node, prefix: bytes) -> Iterator[tuple[bytes, Owner]]:
    todo = [(top, prefix)]
    while todo:
        node, prefix = todo.pop()
        text = prefix + node.label
        if node.owner:
            yield text, node.owner
        todo += [(child, text) for child in node.children.values()]


def _weight(top: Node) -> int:
    total, todo = 0, [top]
    while todo:
        node = todo.pop()
        total += len(node.label) + NODE_BYTES
        todo += node.children.values()
    return total


def _rows(found: Iterator[tuple[bytes, Owner]]) -> Iterator[pa.RecordBatch]:
    """(text, length, id, n) in batches of bounded size."""
    texts, owners, held = [], [], 0
    for text, owner in found:
        texts.append(text)
        owners.append(owner)
        held += len(text)
        if held > 8 << 20:
            yield _batch(texts, owners)
            texts, owners, held = [], [], 0
    if texts:
        yield _batch(texts, owners)


def _batch(texts: list[bytes], owners: list[Owner]) -> pa.RecordBatch:
    length, ids, n = zip(*owners)
    return pa.RecordBatch.from_arrays(
        [pa.array(texts, pa.binary()), pa.array(length, pa.int64()), pa.array(ids, pa.int64()), pa.array(n, pa.int64())],
        ["text", "length", "id", "n"])


def _owners(batch: pa.RecordBatch) -> Iterator[tuple[bytes, Owner]]:
    columns = [batch.column(c) for c in ("text", "length", "id", "n")]
    for i in range(batch.num_rows):
        text, *owner = (c[i].as_py() for c in columns)
        yield text, tuple(owner)


def _gather(most_bytes: int):
    """The distinct texts that a task reads, each with its owner so far."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = Trie()
        for batch in batches:
            for text, owner in _owners(batch):
                trie.insert(text, owner)
                while trie.held > most_bytes and trie.top.children:
                    yield from _rows(trie.spill())
        yield from _rows(trie.drain())

    return run


def _settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The final owner of every text, from rows sorted by length and digest."""
    trie, current, done = Trie(), None, []

    def owners() -> pa.RecordBatch:
        digests, found = zip(*done)
        _, ids, n = zip(*found)
        return pa.RecordBatch.from_arrays(
            [pa.array(digests, pa.binary()), pa.array(ids, pa.int64()), pa.array(n, pa.int64())],
            ["digest", "keep_id", "group_size"])

    def settle() -> None:
        found = [owner for _, owner in trie.drain()]
        if len(found) > 1:
            raise ValueError(f"different texts share the SHA-256 digest {current.hex()}")
        done.extend((current, owner) for owner in found)

    for batch in batches:
        for digest, (text, owner) in zip(batch.column("digest").to_pylist(), _owners(batch)):
            if digest != current:
                settle()
                current = digest
            trie.insert(text, owner)
        if len(done) > 10_000:
            yield owners()
            done.clear()
    settle()
    if done:
        yield owners()


def exact_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", ignored: str = WHITE_SPACE,
    trie_bytes: int = TRIE_BYTES,
) -> DataFrame:
    """The owner of every row's text: id, keep_id, group_size, kept and digest (binary SHA-256).

    Texts are equal if they are so without the characters ``ignored``.  The longest
    original stays, then the smallest id.  A null text counts as empty, and empty
    texts are one group.  Null ids come last.  Rows sharing an id and a text are
    kept or dropped together.  Other columns are ignored.  An empty table gives an
    empty result.
    """
    original = F.coalesce(F.col(text_column), F.lit(""))
    text = F.translate(original, ignored, "").cast("binary")
    texts = docs.select(text.alias("text"), F.length(original).cast("bigint").alias("length"),
                        F.col(id_column).cast("bigint").alias("id"), F.lit(1).cast("bigint").alias("n"))
    gathered = texts.mapInArrow(_gather(trie_bytes), texts.schema).withColumn("digest", _digest(F.col("text")))
    sorted_texts = gathered.repartition(F.octet_length("text"), "digest").sortWithinPartitions(F.octet_length("text"), "digest")
    owners = stored(sorted_texts.mapInArrow(_settle, "digest binary, keep_id bigint, group_size bigint"), "text-owners")
    # A text on its own is its own owner, so only groups are looked up.
    rows = docs.select(F.col(id_column), _digest(text).alias("digest"))
    found = rows.join(bounded_broadcast(owners.where("group_size > 1")), "digest", "left")
    keep_id = F.when(F.col("group_size").isNull(), F.col(id_column)).otherwise(F.col("keep_id"))
    return found.select(
        id_column, keep_id.alias("keep_id"), F.coalesce("group_size", F.lit(1)).cast("bigint").alias("group_size"),
        keep_id.eqNullSafe(F.col(id_column)).alias("kept"), "digest")


def _digest(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))
