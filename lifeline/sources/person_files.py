"""Person records as JSON lines: reading output folders, checking each line, writing.

A person line is one complete JSON object whose ``id`` is a JSON integer and whose
``title`` is a JSON string.  Lines are parsed once into Spark's VARIANT type so the
JSON type of every value can be checked exactly (a quoted number is not an id).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lifeline.functions.analysis import iso_date
from lifeline.session import fs_path

# Lines of person files, one row per line of a file inside an output folder.
LINE_SCHEMA = T.StructType([
    T.StructField("batch", T.IntegerType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("written_at", T.TimestampType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

PERSON_COLUMNS = ["id", "title", "names", "birth_date", "death_date", "birth_place", "death_place"]
ORDER_COLUMNS = ["batch", "written_at", "file_name", "line_no"]


def read_person_lines_table(spark: SparkSession, path: str) -> DataFrame:
    """Lines of person files kept as a Parquet table."""
    return spark.read.schema(LINE_SCHEMA).parquet(path)


def _json_files(spark: SparkSession, kind: str, folder: str) -> tuple[DataFrame, F.Column]:
    """The *.json files of a folder and its subfolders, and their path within it."""
    fs, path = fs_path(spark, folder)
    root = fs.makeQualified(path).toUri().getPath().rstrip("/")
    files = spark.read.format(kind).option("pathGlobFilter", "*.json").option("recursiveFileLookup", "true") \
        .option("lineSep", "\n").load(folder)
    # the path comes as a URL, in which a plus sign stands for itself
    full = F.url_decode(F.replace(F.regexp_replace("_metadata.file_path", "^[a-zA-Z0-9+.-]+:(//[^/]*)?", ""), F.lit("+"), F.lit("%2B")))
    return files, F.substr(full, F.lit(len(root) + 2))


def person_file_names(spark: SparkSession, folder: str) -> DataFrame:
    """(file_name) of every *.json file that is not of zero bytes.  The files are listed, not read."""
    files, name = _json_files(spark, "binaryFile", folder)
    return files.select(name.alias("file_name"))


def read_person_folder(spark: SparkSession, folder: str, batch: int = 0) -> DataFrame:
    """Lines of the *.json files of an output folder and its subfolders, numbered from 0 in each file.

    Large files are read in splits.  Rows of a split come in order, so a line's number is its place in the
    split plus the lines of the splits before, which are counted first.
    """
    files, name = _json_files(spark, "text", folder)
    rows = files.select(F.col("value").alias("line"), name.alias("file_name"), F.monotonically_increasing_id().alias("row"),
                        F.col("_metadata.file_block_start").alias("split"), F.col("_metadata.file_modification_time").alias("written_at"))
    splits = rows.groupBy("file_name", "split").agg(F.min("row").alias("first"), F.count("*").alias("n"))
    before = Window.partitionBy("file_name").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    starts = splits.select("file_name", "split", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("shift"))
    return rows.join(starts, ["file_name", "split"]).select(
        F.lit(batch).cast("int").alias("batch"), "file_name", "written_at", (F.col("row") + F.col("shift")).cast("int").alias("line_no"), "line")


_ISO_DATE = r"^(-?)([0-9]{4,})-([0-9]{2}-[0-9]{2})$"


def _checked_date(s: F.Column) -> F.Column:
    """A 'yyyy-MM-dd' string (optional '-', at least four year digits) as a date.

    Other text, impossible dates and years beyond 9999 give NULL.
    """
    sign = F.regexp_extract(s, _ISO_DATE, 1)
    year = F.regexp_replace(F.regexp_extract(s, _ISO_DATE, 2), r"^0+(?=[0-9]{4})", "")
    rest = F.regexp_extract(s, _ISO_DATE, 3)
    ok = s.rlike(_ISO_DATE) & (F.length(year) == 4)
    return F.when(ok, F.concat(sign, year, F.lit("-"), rest).try_cast("date"))


def _json_string(v: F.Column, key: str) -> F.Column:
    """The string value of ``key``; NULL when absent, JSON null, the text 'null' or not a string."""
    field = F.try_variant_get(v, f"$.{key}", "variant")
    s = F.when(F.schema_of_variant(field) == "STRING", F.try_variant_get(v, f"$.{key}", "string"))
    return F.nullif(s, F.lit("null"))


def _without_repeated_keys(line: F.Column) -> F.Column:
    """An object that repeats a key is written again with the person keys alone, each with its last value.

    The JSON parser takes repeated keys for an error.  Other lines stay as they are.
    """
    record = "struct<" + ",".join(f"{c}:variant" for c in PERSON_COLUMNS) + ">"
    # as an element and as a value, so that text before or after the object makes both differ or fail
    element = F.from_json(F.concat(F.lit("["), line, F.lit("]")), f"array<{record}>")
    value = F.from_json(F.concat(F.lit('{"v":'), line, F.lit(',"end":1}')), f"v {record}, end int")
    keys = F.json_object_keys(line)
    repeated = F.try_parse_json(line).isNull() & (F.size(F.array_distinct(keys)) < F.size(keys))
    whole = (F.size(element) == 1) & (value["end"] == 1) & F.rtrim(line).endswith("}")
    return F.when(repeated & whole, F.to_json(value["v"])).otherwise(line)


def classify_person_lines(lines: DataFrame) -> DataFrame:
    """Every counted line with its parsed person (or NULLs) and a reject reason.

    Only lines of ``*.json`` files count, and empty or blank lines are skipped.
    ``reason`` is NULL for a person line, else 'malformed', 'bad_id' or 'bad_title'.
    """
    counted = lines.where(F.col("file_name").endswith(".json") & (F.trim(F.col("line")) != "")) \
        .where(F.col("line").rlike(r"\S"))
    staged = counted.withColumn("_json", _without_repeated_keys(F.col("line"))).withColumn("_v", F.try_parse_json("_json"))
    vv = F.col("_v")
    is_object = (
        vv.isNotNull()
        & F.schema_of_variant(vv).startswith("OBJECT<")
        & F.regexp_replace(F.col("_json"), r"\s+$", "").endswith("}")
        # the parser ignores what follows a value; inside brackets and braces it does not
        & F.try_parse_json(F.concat(F.lit("["), "_json", F.lit("]"))).isNotNull()
        & F.try_parse_json(F.concat(F.lit('{"v":'), "_json", F.lit("}"))).isNotNull()
    )
    id_type = F.schema_of_variant(F.try_variant_get(vv, "$.id", "variant"))
    title_type = F.schema_of_variant(F.try_variant_get(vv, "$.title", "variant"))
    staged = staged.withColumn(
        "reason",
        F.when(~F.coalesce(is_object, F.lit(False)), "malformed")
        .when(~F.coalesce(id_type, F.lit("")).isin("BIGINT", "INT", "SMALLINT", "TINYINT"), "bad_id")
        .when(F.coalesce(title_type, F.lit("")) != "STRING", "bad_title"),
    )
    names = F.when(
        F.schema_of_variant(F.try_variant_get(vv, "$.names", "variant")).startswith("ARRAY<"),
        F.try_variant_get(vv, "$.names", "array<string>"),
    )
    return staged.select(
        *[c for c in LINE_SCHEMA.fieldNames()],
        "reason",
        F.when(F.col("reason").isNull(), F.try_variant_get(vv, "$.id", "bigint")).alias("id"),
        F.when(F.col("reason").isNull(), F.try_variant_get(vv, "$.title", "string")).alias("title"),
        names.alias("names"),
        _checked_date(_json_string(vv, "birth_date")).alias("birth_date"),
        _checked_date(_json_string(vv, "death_date")).alias("death_date"),
        _json_string(vv, "birth_place").alias("birth_place"),
        _json_string(vv, "death_place").alias("death_place"),
    )


def person_rows(classified: DataFrame) -> DataFrame:
    """The valid person lines, one row per line, repeats kept."""
    return classified.where(F.col("reason").isNull()).select(
        "batch", "file_name", "line_no", "written_at", *PERSON_COLUMNS,
    )


def line_rejects(classified: DataFrame) -> DataFrame:
    """Counted lines that are not persons, with the reason."""
    return classified.where(F.col("reason").isNotNull()).select(
        "batch", "file_name", "line_no", "line", "reason",
    )


def person_json(persons: DataFrame) -> DataFrame:
    """(id, line): each person as one JSON object with the seven keys in order.

    Dates are 'yyyy-MM-dd' with a '-' for negative years; missing values are JSON null.
    """
    record = F.struct(
        F.col("id"), F.col("title"), F.col("names"),
        iso_date(F.col("birth_date")).alias("birth_date"),
        iso_date(F.col("death_date")).alias("death_date"),
        F.col("birth_place"), F.col("death_place"),
    )
    return persons.select("id", F.to_json(record, {"ignoreNullFields": "false"}).alias("line"))


def write_person_json(persons: DataFrame, path: str) -> None:
    """Write persons as JSON-lines files into a new folder; fails if it exists."""
    persons.select(
        "id", "title", "names",
        iso_date(F.col("birth_date")).alias("birth_date"),
        iso_date(F.col("death_date")).alias("death_date"),
        "birth_place", "death_place",
    ).write.mode("errorifexists").option("ignoreNullFields", "false").json(path)
