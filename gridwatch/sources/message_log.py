"""A stream source for feeds kept as a log of Parquet files, with ``seq`` numbers as its offsets.

A stream's checkpoint then says up to which message it has read, and a new one can start at any message:

    spark.dataSource.register(MessageLog)
    feed = (spark.readStream.format("message_log").schema(SCHEMAS["fault_feed"])
            .option("afterSeq", 120_000).load("/data/feeds/fault_feed"))
    fault_stream(spark, feed, ...)

Each batch takes the messages after the last one's highest ``seq`` up to the newest there is, whichever files hold
them.  The log must be written in ``seq`` order: a file that lands after a batch with higher numbers is
not read.  For files that land in any order, pass the folder itself to the stream.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


@dataclass
class Block(InputPartition):
    """The messages of one row group with ``after < seq <= upto``."""

    path: str
    row_group: int
    after: int
    upto: int


class MessageLog(DataSource):
    """Options: ``path``, a folder of Parquet files or one file, and ``afterSeq``, where a new stream starts."""

    @classmethod
    def name(cls) -> str:
        return "message_log"

    def streamReader(self, schema: StructType) -> MessageLogReader:
        return MessageLogReader(self.options["path"], int(self.options.get("afterSeq", -1)), schema)


class MessageLogReader(DataSourceStreamReader):
    def __init__(self, path: str, after: int, schema: StructType):
        self.path, self.after, self.schema = path, after, schema
        # Per file the lowest and highest seq of every row group; files never change, so footers are read once.
        self.ranges: dict[str, list[tuple[int, int] | None]] = {}

    def _open(self) -> tuple[fs.FileSystem, str]:
        path = self.path
        if path.startswith("file:"):
            path = "/" + path.removeprefix("file:").lstrip("/")
        return fs.FileSystem.from_uri(path)

    def _refresh(self) -> None:
        files, root = self._open()
        found = files.get_file_info(root)
        if found.type == fs.FileType.Directory:
            found = files.get_file_info(fs.FileSelector(root))
        else:
            found = [found]
        for info in found:
            if info.path in self.ranges or not info.base_name.endswith(".parquet") or info.base_name.startswith(("_", ".")):
                continue
            meta = pq.read_metadata(info.path, filesystem=files)
            column = meta.schema.to_arrow_schema().names.index("seq")
            groups = (meta.row_group(i) for i in range(meta.num_row_groups))
            self.ranges[info.path] = [self._range(g.column(column).statistics) if g.num_rows else None for g in groups]

    @staticmethod
    def _range(statistics: pq.Statistics | None) -> tuple[int, int]:
        if statistics is None or not statistics.has_min_max:
            raise ValueError("the files of a message log need statistics of their seq column")
        return statistics.min, statistics.max

    def initialOffset(self) -> dict:
        return {"seq": self.after}

    def latestOffset(self) -> dict:
        self._refresh()
        return {"seq": max([self.after, *(r[1] for groups in self.ranges.values() for r in groups if r)])}

    def partitions(self, start: dict, end: dict) -> list[Block]:
        self._refresh()
        return [Block(path, i, start["seq"], end["seq"]) for path, groups in sorted(self.ranges.items())
                for i, r in enumerate(groups) if r and r[1] > start["seq"] and r[0] <= end["seq"]]

    def read(self, partition: Block) -> Iterator[pa.RecordBatch]:
        files, _ = self._open()
        wanted = to_arrow_schema(self.schema)
        with files.open_input_file(partition.path) as source:
            columns = list(dict.fromkeys([*wanted.names, "seq"]))
            for batch in pq.ParquetFile(source).iter_batches(8192, row_groups=[partition.row_group], columns=columns):
                seq = batch.column("seq")
                batch = batch.filter(pc.and_(pc.greater(seq, partition.after), pc.less_equal(seq, partition.upto)))
                if batch.num_rows:
                    yield pa.RecordBatch.from_arrays([batch.column(f.name).cast(f.type) for f in wanted], schema=wanted)
