"""Source for well-formed CSV files that share the same header."""

from collections import Counter
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from lakeveil.errors import SourceError
from lakeveil.functions.fields import split_record
from lakeveil.functions.names import column, fold_name
from lakeveil.functions.text import ascii_lower
from lakeveil.operators.columns import fill_null_strings
from lakeveil.operators.divided import QuarantineSpec, DividedRows
from lakeveil.sources.records import read_records

# RFC 4180 quoting: backslash and NUL are treated as literal characters.
CSV_QUOTE_OPTIONS = {"quote": '"', "escape": '"', "charToEscapeQuoteEscaping": '"'}

_CORRUPT_RECORD_COL = "__ragged"


@dataclass(frozen=True)
class CsvSource:
    """CSV files with a header, read in parallel splits. Fields are strings, and never null.

    A mismatched header or field count fails the job, because sensitive values could shift into an
    unprotected column. Use :mod:`lakeveil.sources.exports` for such files.

    With ``multiline``, quoted fields may contain line breaks, and parsing matches Python's ``csv``
    module. This requires an initial scan of the files, which raises on an unclosed quote; a record
    larger than ``max_record_bytes`` also fails the job. Disable ``multiline`` to skip that scan.
    Lines end with LF, CRLF or CR unless ``line_end`` is set. CR-only files are splittable only if
    it is set.

    With ``ragged``, :meth:`divide` quarantines records that have the wrong field count.
    """

    path: str
    multiline: bool = True
    line_end: str | None = None
    max_record_bytes: int = 16 << 20
    ragged: bool = False

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all records from all files."""
        return self._read_records(spark) if self.multiline else self._read_lines(spark)

    def divide(self, spark: SparkSession) -> DividedRows:
        """Read all records. If ``ragged``, quarantine those with a wrong field count as ``lines``.

        Quarantined records have a ``file_id``, starting ``line_no`` and ``reason``, but no raw
        text. Ragged files always require the initial scan, which counts the lines in each split.
        """
        if not self.ragged:
            return DividedRows.whole(self.read(spark))
        column_names, records_df = self._cells(spark)
        is_valid = F.size("cells") == len(column_names)
        error_details = F.expr(
            "struct(file AS file_id, line_no, 'wrong_width' AS reason)"
        )
        parsed_df = records_df.select(
            *(
                F.when(is_valid, F.get("cells", i)).alias(name)
                for i, name in enumerate(column_names)
            ),
            F.when(~is_valid, error_details).alias(_CORRUPT_RECORD_COL),
        )
        return DividedRows(
            parsed_df,
            column_names,
            F.isnull(_CORRUPT_RECORD_COL),
            {"lines": QuarantineSpec(F.col(_CORRUPT_RECORD_COL))},
        )

    def _cells(self, spark: SparkSession) -> tuple[list[str], DataFrame]:
        headers_df, records_df = read_records(
            spark, self.path, self.line_end, self.max_record_bytes
        )
        # Wrapping the split in explode() stops Spark from re-evaluating it for the validation.
        fields = F.explode(F.array(split_record(F.col("record")))).alias("cells")
        return self._names(headers_df), records_df.select("file", "line_no", fields)

    def _read_records(self, spark: SparkSession) -> DataFrame:
        column_names, records_df = self._cells(spark)
        error_message = F.format_string(
            "A record with %d fields doesn't fit the header of %s",
            F.size("cells"),
            "file",
        )
        is_valid = F.assert_true(
            F.size("cells") == len(column_names), error_message
        ).isNull()
        validated_df = records_df.filter(is_valid)
        return validated_df.select(
            *(F.get("cells", i).alias(name) for i, name in enumerate(column_names))
        )

    def _names(self, headers_df: DataFrame) -> list[str]:
        """Return the shared header's column names, adding an index to empty or duplicate ones."""
        header_fields = split_record(F.col("record"))
        example = F.min(F.struct("file", header_fields.alias("names"))).alias("example")
        distinct_headers_df = headers_df.groupBy(
            F.transform(header_fields, ascii_lower).alias("folded")
        ).agg(example)
        headers = distinct_headers_df.select("example.*").orderBy("file").take(2)
        if not headers:
            raise SourceError(f"No file under {self.path} has a header.")
        if len(headers) > 1:
            raise SourceError(
                f"A header does not conform: {headers[1].file} to {headers[0].file}."
            )
        name_counts = Counter(map(fold_name, headers[0].names))
        return [
            name if name and name_counts[fold_name(name)] == 1 else f"{name or '_c'}{i}"
            for i, name in enumerate(headers[0].names)
        ]

    def _read_lines(self, spark: SparkSession) -> DataFrame:
        options = {**CSV_QUOTE_OPTIONS, "header": True, "enforceSchema": False}
        if self.line_end:
            options["lineSep"] = self.line_end
        column_names = spark.read.options(**options).csv(self.path).columns
        schema = StructType(
            [
                StructField(name, StringType())
                for name in [*column_names, _CORRUPT_RECORD_COL]
            ]
        )
        reader = spark.read.options(
            **options, columnNameOfCorruptRecord=_CORRUPT_RECORD_COL
        )
        records_df = reader.schema(schema).csv(self.path)

        # Spark's FAILFAST mode would leak the plaintext record in its error. This message references
        # every column because Spark validates the field count only when it parses all of them.
        error_message = F.format_string(
            "A record with %d filled fields doesn't fit the header of %s",
            F.size(F.array_compact(F.array(*map(column, column_names)))),
            F.col("_metadata.file_path"),
        )
        validated_df = records_df.filter(
            F.assert_true(F.col(_CORRUPT_RECORD_COL).isNull(), error_message).isNull()
        )
        return fill_null_strings(validated_df.drop(_CORRUPT_RECORD_COL))
