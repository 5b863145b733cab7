"""Audits of landing files, read as one row per line.

The input has the columns ``source_file``, ``line_number``, ``landed_at`` and ``line_text``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from eventmart.bookings.schema import EVENT_SCHEMA, EVENT_FIELDS
from eventmart.operators.joins import skew_join
from eventmart.sources.landing import JSON_OPTIONS

LINE_CLASSES = ("blank", "broken", "mistyped", "readable")
BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

# Matches a JSON string literal, capturing everything after the opening quote.
JSON_STRING = r'"((?:[^"\\]++|\\.)*+")'
STRING_MARKER = "s"

# Maps a value's first character to its JSON type. Any other character indicates a number.
JSON_TYPES = {
    STRING_MARKER: "string",
    "{": "object",
    "[": "array",
    "t": "boolean",
    "f": "boolean",
}


def audit_json_parsing(lines: DataFrame) -> DataFrame:
    """Count the blank, malformed, type-mismatched and readable lines in each file.

    Uses the same parser and options as ingestion. Only lines that fail the event schema are
    parsed again, with an all-string schema, to check whether they are JSON objects.
    """
    string_schema = StructType(
        [StructField(name, StringType()) for name in EVENT_FIELDS]
    )
    line_class_expr = (
        F.when(F.btrim("line_text", F.lit(" \t")) == "", "blank")
        .when(_matches_schema(EVENT_SCHEMA), "readable")
        .when(_matches_schema(string_schema), "mistyped")
        .otherwise("broken")
    )
    line_class = F.col("line_class")
    bad_line_number = F.when(
        line_class.isin("broken", "mistyped"), F.col("line_number")
    )
    classified = lines.withColumn("line_class", line_class_expr)
    return classified.groupBy("source_file").agg(
        F.count("*").alias("line_count"),
        *(
            F.count_if(line_class == name).alias(f"{name}_lines")
            for name in LINE_CLASSES
        ),
        F.min(bad_line_number).alias("first_bad_line"),
    )


def _strip_bom() -> Column:
    """Strip a leading byte order mark from ``line_text``, as the file reader does."""
    line = F.col("line_text")
    return F.when(line.startswith(BYTE_ORDER_MARK), F.substr(line, F.lit(2))).otherwise(
        line
    )


def _matches_schema(schema: StructType) -> Column:
    """Check whether ``line_text`` is a JSON object whose values all conform to the schema."""
    options = {**JSON_OPTIONS, "columnNameOfCorruptRecord": "_unfit"}
    parse_schema = StructType([*schema, StructField("_unfit", StringType())])
    # Blank text parses to a null struct, so the corrupt record column cannot flag it.
    has_value = F.btrim(_strip_bom(), F.lit(" \t")) != ""
    return (
        has_value & F.from_json(_strip_bom(), parse_schema, options)["_unfit"].isNull()
    )


def profile_schema_drift(lines: DataFrame) -> DataFrame:
    """Return counts and first and last landing times for each top-level field name and JSON type."""
    # "1" and 1 are identical when parsed as strings, so prefix each string literal with a marker.
    marked_json = F.regexp_replace(_strip_bom(), JSON_STRING, f'"{STRING_MARKER}$1')
    # Wrap the line in an array, since the parser otherwise ignores trailing content after a value.
    wrapped_json = F.concat(F.lit("["), marked_json, F.lit(",{}]"))
    items = F.from_json(wrapped_json, "array<map<string,string>>", JSON_OPTIONS)

    def infer_field_type(field: Column) -> Column:
        first_char = F.substring(field.value, 1, 1)
        json_type = F.when(field.value.isNull(), "null")
        for character, name in JSON_TYPES.items():
            json_type = json_type.when(first_char == character, name)
        name = F.substr(field.key, F.lit(len(STRING_MARKER) + 1))
        return F.struct(
            name.alias("field_name"), json_type.otherwise("number").alias("json_type")
        )

    entries = F.when(F.size("items") == 2, F.map_entries(F.get("items", 0)))
    parsed = lines.withColumn("items", items).withColumn(
        "layout", F.transform(entries, infer_field_type)
    )
    # Most lines in a file share a schema, so aggregate before exploding the fields.
    schema_counts = parsed.groupBy("source_file", "layout").agg(
        F.count("*").alias("lines"),
        F.min("landed_at").alias("first"),
        F.max("landed_at").alias("last"),
    )
    fields = schema_counts.select("*", F.inline(F.array_distinct("layout")))
    return fields.groupBy("field_name", "json_type").agg(
        F.col("field_name").isin(*EVENT_FIELDS).alias("is_declared"),
        F.sum("lines").alias("line_count"),
        F.count_distinct("source_file").alias("file_count"),
        F.min("first").alias("first_landed_at"),
        F.max("last").alias("last_landed_at"),
    )


def find_duplicate_files(lines: DataFrame) -> DataFrame:
    """Return each duplicate file with the earliest file that has the same lines, in any order.

    Files are fingerprinted by taking four 60-bit chunks of each line's SHA-256 hash and summing
    each chunk across lines. The sums are order-independent, account for duplicate lines and are
    partially aggregated before the shuffle, so no task needs a whole file.
    """
    hash_chunks = [
        F.conv(F.substring("line_hash", start, 15), 16, 10)
        .cast("bigint")
        .cast("decimal(28,0)")
        for start in range(1, 61, 15)
    ]
    # Spark infers this null filter for one join side. Applying it to both lets them share a scan.
    lines_with_source = lines.where(F.isnotnull("source_file"))
    hashed_lines = lines_with_source.withColumn("line_hash", F.sha2("line_text", 256))
    fingerprints = hashed_lines.groupBy("source_file").agg(
        F.struct(F.count("*").alias("line_count"), *map(F.sum, hash_chunks)).alias(
            "content"
        ),
        F.min("landed_at").alias("landed_at"),
    )
    earliest_file = F.min(F.struct("landed_at", "source_file")).alias("original")
    joined = skew_join(
        fingerprints, fingerprints.groupBy("content").agg(earliest_file), ["content"]
    )
    return joined.where("source_file != original.source_file").select(
        "source_file",
        F.col("original.source_file").alias("original_file"),
        "content.line_count",
        "landed_at",
        F.col("original.landed_at").alias("original_landed_at"),
    )
