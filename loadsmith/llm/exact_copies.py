"""Exact deduplication with Patricia tries that own the distinct texts.

Every input split first merges its own copies in a trie and passes each
distinct text on once.  Those texts are then dealt out by length and content
hash, and the task that owns a (length, hash) pair inserts their full bytes
into a trie whose terminal nodes hold the identifier to keep.  Two texts are
copies only when they end in the same terminal node, so hashes decide where a
text goes but never whether two texts are equal.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadsmith.llm.storage import written
from loadsmith.session import read_table

#: Bytes a trie takes before subtrees leave memory.
TRIE_BYTES = 64 << 20
#: Bytes of a node with its owner, and of each further entry in an owner's list, beside the text.
NODE_BYTES, ENTRY_BYTES = 480, 40

_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))


class Node:
    """A trie node: the bytes on the edge above it, its children, its owner."""

    __slots__ = ("label", "children", "owner")

    def __init__(self, label: bytes):
        self.label = label
        self.children: dict[int, Node] = {}
        self.owner: list | None = None


def _shared_prefix(a: bytes, b: bytes, at: int) -> int:
    """Length of the common prefix of ``a`` and ``b[at:]``."""
    low, high = 0, min(len(a), len(b) - at)
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[at + low : at + middle]:
            low = middle
        else:
            high = middle - 1
    return low


class TextTrie:
    """Compressed radix trie over byte strings; ``held`` estimates the memory of its nodes and labels."""

    def __init__(self):
        self.root, self.held = Node(b""), NODE_BYTES

    def terminal(self, text: bytes) -> Node:
        """The node at which ``text`` ends, inserted if it is new."""
        node, at = self.root, 0
        while at < len(text):
            child = node.children.get(text[at])
            if child is None:
                child = node.children[text[at]] = Node(text[at:])
                self.held += NODE_BYTES + len(text) - at
                return child
            if text.startswith(child.label, at):
                node, at = child, at + len(child.label)
                continue
            shared = _shared_prefix(child.label, text, at)
            fork = Node(child.label[:shared])
            self.held += NODE_BYTES
            node.children[text[at]] = fork
            fork.children[child.label[shared]] = child
            child.label = child.label[shared:]
            node, at = fork, at + shared
        return node

    def spill(self, keep: int = 0) -> Iterator[tuple[bytes, list]]:
        """Give out (text, owner) subtree by subtree, until the rest takes up to ``keep`` bytes."""
        above, top = b"", self.root
        while top.owner is None and len(top.children) == 1:
            top = next(iter(top.children.values()))
            above += top.label
        while top.children and self.held > keep:
            yield from self._released(above, top.children.popitem()[1])
        if self.held > keep:
            if top.owner is not None:
                yield above, top.owner
            self.root, self.held = Node(b""), NODE_BYTES

    def _released(self, above: bytes, node: Node) -> Iterator[tuple[bytes, list]]:
        stack = [(above, node)]
        while stack:
            above, node = stack.pop()
            text = above + node.label
            self.held -= NODE_BYTES + len(node.label)
            if node.owner is not None:
                yield text, node.owner
            stack.extend((text, child) for child in node.children.values())


def _better(keep_largest: bool) -> Callable[[tuple, tuple], bool]:
    """Whether the first (id, row) beats the second; a null id loses to any other."""

    def beats(a: tuple, b: tuple) -> bool:
        if a[0] is None or b[0] is None:
            return b[0] is None and (a[0] is not None or a[1] < b[1])
        if a[0] == b[0]:
            return a[1] < b[1]
        return (a[0] > b[0]) == keep_largest

    return beats


_SPLIT = "row long, id long, node long, rows long, length long, content long, digest string, body binary"
_OWNED = "node long, keep_row long, keep_id long, group_size long, text_sha256 string"


def _batches(rows: Iterator[tuple], schema: pa.Schema, texts_at: int | None = None) -> Iterator[pa.RecordBatch]:
    """Pack rows into record batches of a bounded number of rows and text bytes."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += len(row[texts_at] or b"") if texts_at is not None else 0
        if len(held) >= 10_000 or size > 8 << 20:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)


def _schema(**types: pa.DataType) -> pa.Schema:
    return pa.schema(list(types.items()))


def _merge_split(keep_largest: bool, trie_bytes: int):
    """Per input split: a membership row for each document, a text row for each distinct text."""
    beats = _better(keep_largest)
    schema = _schema(row=pa.int64(), id=pa.int64(), node=pa.int64(), rows=pa.int64(), length=pa.int64(), content=pa.int64(), digest=pa.string(), body=pa.binary())

    def spilled(trie: TextTrie, keep: int = 0) -> Iterator[tuple]:
        for text, (node, best, rows) in trie.spill(keep):
            content = xxhash.xxh3_64_intdigest(text) - (1 << 63)
            yield best[1], best[0], node, rows, len(text), content, hashlib.sha256(text).hexdigest(), text

    def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        trie, row = TextTrie(), TaskContext.get().partitionId() << 40
        for batch in batches:
            texts = batch.column(1).cast(pa.large_binary())
            for id_, text in zip(batch.column(0).to_pylist(), texts):
                node = trie.terminal((text.as_py() or b"").translate(_LOWER))
                if node.owner is None:
                    node.owner = [row, (id_, row), 0]
                elif beats((id_, row), node.owner[1]):
                    node.owner[1] = (id_, row)
                node.owner[2] += 1
                yield row, id_, node.owner[0], None, None, None, None, None
                row += 1
                if trie.held > trie_bytes:
                    yield from spilled(trie, trie_bytes // 2)
        yield from spilled(trie)

    return lambda batches: _batches(rows_of(batches), schema, 7)


def _own_texts(keep_largest: bool, trie_bytes: int):
    """Per owner task: merge equal texts of all splits.  Rows arrive by length and hash."""
    beats = _better(keep_largest)
    schema = _schema(node=pa.int64(), keep_row=pa.int64(), keep_id=pa.int64(), group_size=pa.int64(), text_sha256=pa.string())

    def spilled(trie: TextTrie) -> Iterator[tuple]:
        for _, (best, rows, digest, nodes) in trie.spill():
            for node in nodes:
                yield node, best[1], best[0], rows, digest

    def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        trie, last = TextTrie(), None
        for batch in batches:
            columns = [batch.column(k).to_pylist() for k in range(7)]
            for row, id_, node_id, rows, length, content, digest, text in zip(*columns, batch.column(7)):
                # Equal texts are neighbours, so whole subtrees are final once their pair is over.
                if (length, content) != last and trie.held > trie_bytes:
                    yield from spilled(trie)
                last = length, content
                node = trie.terminal(text.as_py())
                if node.owner is None:
                    node.owner = [(id_, row), 0, digest, []]
                elif beats((id_, row), node.owner[0]):
                    node.owner[0] = id_, row
                node.owner[1] += rows
                node.owner[3].append(node_id)
                trie.held += ENTRY_BYTES
        yield from spilled(trie)

    return lambda batches: _batches(rows_of(batches), schema)


def exact_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", keep: str = "smallest", trie_bytes: int = TRIE_BYTES) -> DataFrame:
    """Find texts that are equal but for the case of A-Z, and the row of each that stays.

    Returns one row per input row: ``doc_id``, ``keep_id`` (id of the row that
    stays), ``group_size``, ``kept`` and ``text_sha256`` (hex, of the
    lower-cased text in UTF-8).  ``keep`` is "smallest" or "largest" id.

    A null text counts as empty, and all empty texts are copies of each other.
    A row with a null id stays only if all its copies have null ids.  Of rows
    that repeat an id and a text exactly one is kept.  Extra columns are
    ignored; an empty table gives an empty result.

    Only distinct texts of each split are shuffled, so a text that fills a
    third of the table reaches its owner once per split.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep is 'smallest' or 'largest', not {keep!r}")
    largest = keep == "largest"
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    split = written(rows.mapInArrow(_merge_split(largest, trie_bytes), _SPLIT), "split-texts")
    texts = split.where(F.col("rows").isNotNull()).repartition("length", "content").sortWithinPartitions("length", "content")
    owned = texts.mapInArrow(_own_texts(largest, trie_bytes), _OWNED)
    members = split.where(F.col("rows").isNull()).select("row", "id", "node")
    return members.join(owned, "node").select(
        F.col("id").alias("doc_id"),
        "keep_id",
        "group_size",
        (F.col("row") == F.col("keep_row")).alias("kept"),
        "text_sha256",
    )


def exact_copies_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document: which copy of its text stays (the largest id), and how many there are."""
    return exact_copies(read_table(spark, data_dir, "documents"), keep="largest")
