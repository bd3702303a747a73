"""Token-id output: texts as compressed files of token ids, in key order.

Documents are sorted by key over the cluster.  Each task encodes its texts and
packs them into segments (:mod:`gridspread.llm.rans`), which Spark writes as
rows of a Parquet table, so that any file system will do and a lost task is
simply run again.  A row also lists its documents and their numbers of ids.
"""

from __future__ import annotations

import itertools
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, LongType, StructType

from gridspread.llm.frames import settled_small, slices, task_number

#: Ids after which a segment is closed; a document is never split.
SEGMENT = 1 << 21
#: Words whose ids each worker remembers.
KNOWN_WORDS = 500_000
#: Characters that are split into words at once; as objects, words take many times their length.
SPLIT_CHARS = 1 << 20
#: What the vocabulary writes at the end of each word's last piece.
WORD_END = "</w>"


class WordEncoder:
    """Encodes texts with a tokenizer that never joins words across white space.

    The ids of a text are then those of its words, and a corpus has far fewer
    different words than words.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values() if not t.normalized]
        self.mark = special[-1]
        self.marks = [s.encode() for s in special]
        self.mark_id = self.tokenizer.token_to_id(self.mark)
        vocabulary = self.tokenizer.get_vocab()
        self.last = np.zeros(max(vocabulary.values()) + 1, bool)
        self.last[[i for piece, i in vocabulary.items() if piece.endswith(WORD_END)]] = True
        self.known: dict[bytes, bytes] = {}
        self.stops = {ord(c): self._ids(c).tobytes() for c in ".,"}

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    def _learn(self, words: set[bytes]) -> None:
        # most words that are new only for their full stop or comma are known without it
        bare = {w[:-1] if w[-1] in self.stops and w[-2:-1].isalnum() else w for w in words}
        new = [w.decode() for w in bare if w not in self.known]
        plain = [w for w in new if w.isalpha()]
        for at in range(0, len(plain), 256):
            # a word of letters has one last piece, which tells where the next one begins
            some = plain[at: at + 256]
            ids = self._ids(" ".join(some))
            ends = (np.flatnonzero(self.last[ids]) + 1).tolist()
            if len(ends) == len(some):
                self._keep(some, ids, [0, *ends], ends)
            else:
                self._learn_marked(some)
        self._learn_marked([w for w in new if not w.isalpha()])
        for w in words - bare:
            self.known[w] = self.known[w[:-1]] + self.stops[w[-1]]

    def _learn_marked(self, words: list[str]) -> None:
        for at in range(0, len(words), 256):
            some = words[at: at + 256]
            ids = self._ids(self.mark.join(some))
            ends = [*np.flatnonzero(ids == self.mark_id).tolist(), len(ids)]
            self._keep(some, ids, [0, *(e + 1 for e in ends)], ends)

    def _keep(self, words: list[str], ids: np.ndarray, starts: list[int], ends: list[int]) -> None:
        raw = ids.tobytes()
        self.known.update((w.encode(), raw[4 * a: 4 * b]) for w, a, b in zip(words, starts, ends))

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text as unsigned 32-bit integers; none for null."""
        step = max(1, len(texts) * SPLIT_CHARS // max(sum(len(t or "") for t in texts), SPLIT_CHARS))
        return [ids for at in range(0, len(texts), step) for ids in self._encode_some(texts[at: at + step])]

    def _encode_some(self, texts: list[str | None]) -> list[bytes]:
        if len(self.known) > KNOWN_WORDS:
            # common words are met, and so learned, before most rare ones
            self.known = dict(itertools.islice(self.known.items(), KNOWN_WORDS // 2))
        raw = [(t or "").encode() for t in texts]
        odd = {i for i, t in enumerate(raw) if any(m in t for m in self.marks)}
        words = [[] if i in odd else t.lower().split() for i, t in enumerate(raw)]
        self._learn(set(itertools.chain.from_iterable(words)) - self.known.keys())
        ids = [b"".join(map(self.known.__getitem__, w)) for w in words]
        for i in odd:
            ids[i] = self._ids(texts[i]).tobytes()
        return ids


_encoders: dict[str, WordEncoder] = {}


def word_encoder(path: str) -> WordEncoder:
    """The encoder of this Python worker, kept from task to task."""
    if path not in _encoders:
        _encoders[path] = WordEncoder(path)
    return _encoders[path]


def write_tokens(df: DataFrame, path: str, tokenizer: str, end_id: int, key: str = "doc_id",
                 text: str = "text") -> None:
    """Writes the token ids of ``df`` in ascending order of ``key`` to ``path``.

    Each document ends with ``end_id``; null and empty texts have only that.
    Null keys come first, equal keys stay together.  An empty table gives a
    table without segments.
    """
    spark_key = df.schema[key].dataType
    document = StructType().add("key", spark_key).add("n_tokens", IntegerType())
    out = (StructType().add("part", IntegerType()).add("segment", IntegerType()).add("n_tokens", LongType())
           .add("documents", ArrayType(document)).add("data", BinaryType()))
    arrow, end = to_arrow_schema(out), np.array([end_id], "<u4").tobytes()

    def run(batches):
        from gridspread.llm import rans

        encoder, part, segment = word_encoder(tokenizer), task_number(), 0
        documents, held, size = [], [], 0

        def close():
            row = [[part], [segment], [size], [documents], [rans.encode(np.frombuffer(b"".join(held), "<u4"))]]
            return pa.RecordBatch.from_arrays([pa.array(v, f.type) for v, f in zip(row, arrow)], schema=arrow)

        for batch in itertools.chain.from_iterable(map(slices, batches)):
            for k, ids in zip(batch.column(0).to_pylist(), encoder.encode(batch.column(1).to_pylist())):
                n = len(ids) // 4 + 1
                documents.append({"key": k, "n_tokens": n})
                held += [ids, end]
                size += n
                if size >= SEGMENT:
                    yield close()
                    documents, held, size, segment = [], [], 0, segment + 1
        if documents:
            yield close()

    ordered = df.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").alias("text")).repartitionByRange(
        "key").sortWithinPartitions("key")
    ordered.mapInArrow(run, out).write.option("compression", "uncompressed").parquet(path)


def read_tokens(spark: SparkSession, path: str, with_ids: bool = False) -> DataFrame:
    """One row per written document: its key, ``start`` (the ids of all
    documents before it), n_tokens, ids_crc32 and, if asked for, its ids."""
    table = spark.read.parquet(path)
    segments = table.select("part", "segment", "n_tokens")
    before = lambda w: F.coalesce(F.sum("n_tokens").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = segments.groupBy("part").agg(F.sum("n_tokens").alias("n_tokens")).select(
        "part", before(Window.orderBy("part")).alias("at"))
    starts = settled_small(segments.withColumn("inner", before(Window.partitionBy("part").orderBy("segment"))).join(
        parts, "part").select("part", "segment", (F.col("at") + F.col("inner")).alias("start")))

    out = StructType().add("key", table.schema["documents"].dataType.elementType["key"].dataType)
    out = out.add("start", LongType()).add("n_tokens", LongType()).add("ids_crc32", LongType())
    out = out.add("ids", ArrayType(LongType())) if with_ids else out
    arrow = to_arrow_schema(out)

    def run(batches):
        from gridspread.llm import rans

        for batch in batches:
            for k in range(batch.num_rows):
                start, documents, data = (batch.column(c)[k] for c in range(3))
                ids = rans.decode(data.as_py()).astype("<u4")
                keys, sizes = documents.values.field("key"), documents.values.field("n_tokens").to_numpy()
                ends = np.cumsum(sizes, dtype=np.int64)
                raw = memoryview(ids.tobytes())
                columns = [keys, ends - sizes + start.as_py(), sizes.astype(np.int64),
                           [zlib.crc32(raw[4 * (e - n): 4 * e]) for e, n in zip(ends.tolist(), sizes.tolist())]]
                if with_ids:
                    columns.append(np.split(ids.astype(np.int64), ends[:-1]))
                yield pa.RecordBatch.from_arrays(
                    [c if isinstance(c, pa.Array) else pa.array(c, f.type) for c, f in zip(columns, arrow)], schema=arrow)

    return table.join(starts, ["part", "segment"]).select("start", "documents", "data").mapInArrow(run, out)
