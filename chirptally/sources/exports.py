"""Lossless exports of result tables for downstream tools."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from chirptally.sources.folders import OwnFolder, list_folder, rename

# Reader and writer options for each format. Hashtags can contain quotes, backslashes, line breaks
# and trailing whitespace. Spark's CSV defaults would trim or split them, so fields are quoted per
# RFC 4180 and not trimmed. CSV cannot distinguish an empty string from a null, but the final
# tables contain neither.
FORMATS = {
    "parquet": {},
    "csv": {
        "header": "true",
        "quoteAll": "true",
        "escape": '"',
        "multiLine": "true",
        "lineSep": "\n",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "mode": "FAILFAST",
    },
    "json": {"mode": "FAILFAST"},
}


class TableExport:
    """A table exported to the ``parquet``, ``csv`` and ``json`` folders under ``path``.

    Writes are staged and replace the current export only once all formats are complete. The library
    never deletes output from previous runs, so each previous version is archived in ``_earlier/N``.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        self._spark = spark
        self._path = path
        self._schema = StructType.fromDDL(schema)

    def write(self, df: DataFrame) -> None:
        """Materialize ``df`` once as Parquet, then convert that output to the other formats."""
        staging = OwnFolder(self._spark, self._path, "_incoming")
        try:
            for file_format, options in FORMATS.items():
                df.to(self._schema).write.options(**options).save(
                    f"{staging.path}/{file_format}", file_format
                )
                df = self._read(staging.path, "parquet")
            archive_path = f"{self._path}/_earlier"
            versions = [
                int(name)
                for name in list_folder(self._spark, archive_path)
                if name.isdigit()
            ]
            next_version = max(versions, default=0) + 1
            existing_names = list_folder(self._spark, self._path)
            for file_format in FORMATS:
                if file_format in existing_names:
                    rename(
                        self._spark,
                        f"{self._path}/{file_format}",
                        f"{archive_path}/{next_version}/{file_format}",
                    )
                staging.move(f"{self._path}/{file_format}", f"/{file_format}")
        finally:
            staging.remove()

    def read(self, file_format: str) -> DataFrame:
        """Read the export in the given format using the declared schema."""
        return self._read(self._path, file_format)

    def _read(self, root: str, file_format: str) -> DataFrame:
        return self._spark.read.load(
            f"{root}/{file_format}", file_format, self._schema, **FORMATS[file_format]
        )
