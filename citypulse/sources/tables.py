"""Raw input tables, read with their declared schemas."""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from citypulse.schemas import RAW_SCHEMAS


def table_path(base: str, name: str) -> str:
    """Location of table ``name`` under folder ``base`` (any Hadoop file system)."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read raw table ``name`` with its declared schema; columns are bound by name."""
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(table_path(base, name))


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, on any Hadoop file system."""
    at = spark._jvm.org.apache.hadoop.fs.Path(path)
    return at.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).getFileStatus(at).isDirectory()


def read_stored(spark: SparkSession, path: str, schema: str, form: str = "parquet") -> DataFrame:
    """A table that earlier runs have written, or no rows if there is none yet.

    Only a missing path counts as none: any other error is raised, so a refused
    read is never taken for an empty table.
    """
    try:
        return spark.read.schema(schema).format(form).load(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def read_text(spark: SparkSession, glob: str) -> DataFrame:
    """Every matching file as lines, one row per line in column ``value``."""
    return spark.read.text(glob)


def read_csv_typed(spark: SparkSession, path: str, schema) -> DataFrame:
    """Headered CSV bound to a fixed schema; a doubled quote escapes a quote."""
    return spark.read.schema(schema).option("header", True).option("escape", '"').csv(path)


def read_csv_strings(spark: SparkSession, path: str) -> DataFrame:
    """Headered CSV with names from the header and every value as text."""
    return spark.read.option("header", True).option("escape", '"').csv(path)


#: Stands for fields without any text while CSV is read, to tell them from quoted empty ones.
_NOT_GIVEN = "\x00"


def read_raw_csv(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Headered CSV files of raw table ``name`` bound to its declared schema.

    ``path`` may be a folder or a pattern of files. Each file's own header line is skipped; a header
    repeated inside a file stays a row and fails the cleaners' checks like any malformed line. Quoted
    fields may hold commas and line breaks, and a doubled quote inside them is a literal quote. An
    empty field is null, a quoted empty one is empty text. Files are read side by side, each by one task.
    """
    return (spark.read.schema(RAW_SCHEMAS[name]).option("header", True).option("escape", '"').option("multiLine", True)
            .option("nullValue", _NOT_GIVEN).option("mode", "PERMISSIVE").csv(path))


def csv_to_raw_tables(spark: SparkSession, csv_dir: str, out_dir: str, names=None) -> list[str]:
    """Convert folders of raw CSV files (``<csv_dir>/<name>/``) into the Parquet layout jobs read.

    ``out_dir`` must not hold those tables yet; nothing is overwritten.
    """
    done = []
    for name in names or [n for n in RAW_SCHEMAS if n not in ("zip_areas", "taxi_zones")]:
        read_raw_csv(spark, f"{csv_dir.rstrip('/')}/{name}", name).write.mode("errorifexists").parquet(
            table_path(out_dir, name))
        done.append(name)
    return done


def lines_to_table(lines: DataFrame, schema, header_first_field: str | None = None) -> DataFrame:
    """Comma-separated text lines (column ``value``) to typed columns.

    Lines whose first field equals ``header_first_field`` (repeated headers) are
    dropped; fields are split on commas outside double quotes.
    """
    from pyspark.sql import functions as F

    kept = lines
    if header_first_field is not None:
        kept = kept.where(F.substring_index(F.col("value"), ",", 1) != header_first_field)
    parsed = kept.select(F.from_csv(F.col("value"), schema.simpleString(), {"escape": '"'}).alias("r"))
    return parsed.select("r.*")
