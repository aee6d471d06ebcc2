"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import islice
from weakref import WeakKeyDictionary

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType

from agroclimate.session import fresh_dir

#: ASCII white space: the characters that separate words and are stripped from lines.
WHITESPACE = " \t\n\x0b\x0c\r"


#: For rows of some MB: by default Parquet looks at the size of a page and of a row group every hundred rows only.
LARGE_ROWS = {"parquet.block.size": 1 << 24} | {
    f"parquet.{part}.size.row.check.{bound}": 1 for part in ("page", "block") for bound in ("min", "max")
}


#: Makes Spark delete the shuffle files of a query when it ends, instead of when its plan is collected as garbage.
CLEAN_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

#: The folder of every table that this process wrote with :func:`shared_table` and still holds.
_written: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def shared_table(df: DataFrame, name: str, **options) -> DataFrame:
    """Write ``df`` to a new folder that all executors share and read it back, cutting its lineage."""
    path = fresh_dir(df.sparkSession, name)
    conf = df.sparkSession.conf
    before = conf.get(CLEAN_SHUFFLES, None)
    conf.set(CLEAN_SHUFFLES, "true")
    try:
        df.write.options(**options).parquet(path)
    finally:
        conf.unset(CLEAN_SHUFFLES) if before is None else conf.set(CLEAN_SHUFFLES, before)
    found = df.sparkSession.read.schema(df.schema).parquet(path)
    _written[found] = path
    return found


def drop_tables(*tables: DataFrame) -> None:
    """Delete tables that :func:`shared_table` returned, once nothing that is still to run reads them."""
    for table in tables:
        spark = table.sparkSession
        path = spark._jvm.org.apache.hadoop.fs.Path(_written.pop(table))
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


#: Bits of a map of hashes; 2**27 take 16 MB.
MAP_BITS = 27


def hash_map(hashes: DataFrame) -> np.ndarray:
    """A bitmap of fixed size with the first bits of the column ``hash``, for :func:`in_map`.

    Spark puts it together in parts of 4 KB. Hashes that share their first bits with one of these count as inside.
    """
    place = F.shiftrightunsigned("hash", 64 - MAP_BITS) + 1
    bits = F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")
    whole = np.zeros((1 << MAP_BITS) // 8, np.uint8)
    for part, own in hashes.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(bits).collect():  # 16 MB at most
        whole[(part - 1) * len(own) : part * len(own)] = np.frombuffer(own, np.uint8)
    return whole


def in_map(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which of the unsigned ``hashes`` may be among those of the map."""
    at = hashes >> np.uint64(64 - MAP_BITS)
    return (bitmap[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 == 1


def shared_maps(spark: SparkSession, *maps: np.ndarray | None) -> Callable[[], list[np.ndarray | None]]:
    """A function that returns the ``maps`` inside tasks.

    They are sent compressed: every process keeps a copy on disk, and the maps of small tables are nearly empty.
    """
    sent = spark.sparkContext.broadcast([own if own is None else pa.compress(own, "zstd", asbytes=True) for own in maps])

    def received() -> list[np.ndarray | None]:
        size = (1 << MAP_BITS) // 8
        return [own if own is None else np.frombuffer(pa.decompress(own, size, "zstd"), np.uint8) for own in sent.value]

    return received


def possible_rows(rows: DataFrame, key: str, wanted: DataFrame) -> DataFrame:
    """``rows`` without most of those whose hash ``key`` is not in ``wanted``, so that a join moves few others."""
    shared = shared_maps(rows.sparkSession, hash_map(wanted.select(F.col(key).alias("hash"))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (bitmap,) = shared()
        for batch in batches:
            yield batch.filter(pa.array(in_map(bitmap, batch.column(key).to_numpy().view(np.uint64))))

    return rows.mapInArrow(run, rows.schema)


def with_row(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``row`` (all columns of ``docs``), ``doc``, ``text`` (null: empty) and ``text_key``.

    The given columns stay inside ``row``, so their names cannot clash with those of an operator.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    return docs.select(
        F.struct("*").alias("row"), F.col(id_col).alias("doc"), text.alias("text"), F.xxhash64(text).alias("text_key")
    )


def same_document(left: DataFrame, right: DataFrame) -> Column:
    """Join condition on id and text, under which repeated rows and null ids find their match."""
    return left["doc"].eqNullSafe(right["doc"]) & (left["text_key"] == right["text_key"])


class WordCodes:
    """Remembers what an encoder returned for a word; beyond ``limit`` words it forgets those it met last.

    The words met first are mostly the frequent ones. ``encode`` takes a list of distinct words and
    returns a value for each, neither ``None`` nor an array.
    """

    def __init__(self, encode: Callable[[list], Iterable], limit: int = 400_000):
        self.encode, self.limit, self.known = encode, limit, {}

    def __call__(self, words: list) -> list:
        found = list(map(self.known.get, words))
        if None in found:
            at = [i for i, code in enumerate(found) if code is None]
            missing = list({words[i] for i in at})
            if len(self.known) + len(missing) > self.limit:
                self.known = dict(islice(self.known.items(), self.limit // 2))
            self.known.update(zip(missing, self.encode(missing)))
            for i in at:
                found[i] = self.known[words[i]]
        return found


#: What tasks of this process made for those after them, and which of it the latest one asked for.
_kept: dict[tuple, object] = {}
_asked: set[tuple] = set()


def kept_between_tasks(make: Callable, *args):
    """``make(*args)``, made once for all tasks of a process that follow each other and ask for it."""
    key = (make, *args)
    _asked.add(key)
    if key not in _kept:
        _kept[key] = make(*args)
    return _kept[key]


def begun(start: Callable[[], Callable]) -> Callable:
    """``start()`` of a new task, after which its process gives up what only earlier tasks asked for."""
    _asked.clear()
    rows_of = start()
    for key in _kept.keys() - _asked:
        del _kept[key]
    return rows_of


ARROW_TYPES = {
    "int": pa.int32(), "bigint": pa.int64(), "double": pa.float64(), "boolean": pa.bool_(), "string": pa.string(),
    "binary": pa.binary(), "array<int>": pa.list_(pa.int32()), "array<bigint>": pa.list_(pa.int64()),
}


def map_texts(
    source: DataFrame,
    added: str,
    start: Callable[[], Callable[..., Iterable[tuple]]],
    *,
    using: str | None = None,
    flush: int = 50_000,
) -> DataFrame:
    """Turn the column ``text`` into any number of rows with the ``added`` columns; the others are repeated.

    ``start`` runs once per task and returns the function that yields the rows of one text (null is
    given as an empty one), and gets the value of the column ``using`` besides, if one is named. At most about ``flush`` rows of output are held at a time.
    """
    kept = [field for field in source.schema if field.name not in ("text", using)]
    fields = StructType.fromDDL(added).fields
    types = [ARROW_TYPES[field.dataType.simpleString()] for field in fields]
    names = [field.name for field in (*kept, *fields)]
    width = len(kept)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows_of = begun(start)
        for batch in batches:
            at, rows = [], []

            def done() -> pa.RecordBatch:
                columns = zip(*rows) if rows else [[] for _ in types]
                own = [batch.column(k).take(pa.array(at, pa.int64())) for k in range(width)]
                return pa.RecordBatch.from_arrays([*own, *map(pa.array, columns, types)], names=names)

            for i, (text, *more) in enumerate(zip(*batch.columns[width:])):
                for row in rows_of(text.as_py() or "", *(value.as_py() for value in more)):
                    at.append(i)
                    rows.append(row)
                if len(rows) >= flush:
                    yield done()
                    at, rows = [], []
            yield done()

    given = source.select(*(field.name for field in kept), "text", *([using] if using else []))
    return given.mapInArrow(run, StructType([*kept, *fields]))
