"""Parse JSON deliveries (one file per row) and JSON lookup documents."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType, StructField, StructType

from cohortlake.functions.columns import ColumnOrName, column, evaluate_once
from cohortlake.functions.text import null_if_empty
from cohortlake.sources.schemas import to_ddl
from cohortlake.sources.splitting import split_into_records

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# The parser converts every number except plain integers to a double, which loses precision. Such
# numbers are quoted and prefixed with this marker before parsing, then restored afterwards.
NUMBER_MARKER = "number-7c1e5a90d34b:"
# Temporary escape for occurrences of the marker in the data itself.
_ESCAPED_MARKER = f"{NUMBER_MARKER}!"
_STRING = r'"(?:[^"\\]++|\\.)*+"'
_PLAIN_INTEGER = r"(?:0|-?[1-9]\d{0,17}+)(?![\d.eE])"
_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+"
_UP_TO_NEXT_NUMBER = (
    rf'\G((?:[^"\d-]++|{_STRING}|{_PLAIN_INTEGER})*+)({_NUMBER})(?!\s*+:)'
)
_ARRAY_START = r"\A[ \t\r\n]*\["
# Java matches an atomic group faster than the equivalent possessive quantifier.
_ARRAY_WITH_PLAIN_NUMBERS = rf'{_ARRAY_START}(?:"(?>[^"\\]*)(?:\\.(?>[^"\\]*))*+"|(?>[^"\d-]+)|{_PLAIN_INTEGER})*+\z'
_STRING_MAP_TYPE = MapType(StringType(), StringType())


def restore_number_literals(text: ColumnOrName) -> Column:
    """Restore each marked number in a record or field value to its original literal."""
    text = column(text)
    restored = F.regexp_replace(
        text, rf'(?:"|\A){NUMBER_MARKER}({_NUMBER})(?:"|\z)', "$1"
    )
    unescaped = F.replace(restored, F.lit(_ESCAPED_MARKER), F.lit(NUMBER_MARKER))
    return F.when(text.contains(NUMBER_MARKER), unescaped).otherwise(text)


def record_texts(content: ColumnOrName) -> Column:
    """Return a file's records as an array of JSON strings, or null if the JSON is invalid.

    Records are the objects in a top-level array, or a single top-level object. Their decimals are
    prefixed with ``NUMBER_MARKER``; see :func:`restore_number_literals`.
    """
    content = column(content)
    is_array = content.rlike(_ARRAY_START)
    elements = F.when(is_array, content).otherwise(
        F.concat(F.lit("["), content, F.lit("]"))
    )

    # The parser stops after one value. Append a bare marker, which cannot occur in escaped content,
    # as a sentinel that is only reached if there is no trailing content.
    escaped = F.replace(elements, F.lit(NUMBER_MARKER), F.lit(_ESCAPED_MARKER))
    wrapped = F.concat(F.lit("["), escaped, F.lit(f',["{NUMBER_MARKER}"]]'))
    marked = F.regexp_replace(wrapped, _UP_TO_NEXT_NUMBER, f'$1"{NUMBER_MARKER}$2"')
    parsed = F.from_json(marked, "array<array<string>>", _STRICT_JSON_OPTIONS)

    # String elements are returned unquoted. In the rare case that a string starts with a brace,
    # parse as variants to distinguish strings from objects.
    variants = F.from_json(elements, "array<variant>")
    is_ambiguous = content.contains('"{') | content.contains('"\\u007')
    requoted = F.when(
        is_ambiguous, F.transform(variants, lambda element: F.to_json(element))
    )

    def extract_objects(wrapper: Column) -> Column:
        has_sentinel = F.get(F.get(wrapper, 1), 0) == NUMBER_MARKER
        is_valid = has_sentinel & (is_array | (F.size(F.get(wrapper, 0)) == 1))
        objects = F.zip_with(
            F.get(wrapper, 0),
            F.coalesce(requoted, F.array()),
            lambda text, quoted: F.when(F.coalesce(quoted, text).startswith("{"), text),
        )
        return F.when(is_valid, F.filter(objects, lambda text: text.isNotNull()))

    return evaluate_once(parsed, extract_objects)


def json_records(files: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Explode each file's ``content`` into rows with a ``record_no`` and a JSON string ``record``.

    With ``keep_empty``, a file without records yields one row with a null ``record_no``, and
    ``is_valid_json`` distinguishes malformed files from empty ones.
    """
    passthrough_cols = [name for name in files.columns if name != "content"]
    record_array = record_texts("content").alias("_records")

    def explode_records(df: DataFrame) -> DataFrame:
        return (
            df.select(*passthrough_cols, record_array)
            .withColumn("is_valid_json", F.col("_records").isNotNull())
            .select("*", F.posexplode_outer("_records").alias("_index", "record"))
            .withColumn("record_no", F.col("_index").cast("bigint") + 1)
            .drop("_records", "_index")
        )

    records = split_into_records(files, explode_records)
    return (
        records
        if keep_empty
        else records.dropna(subset="record_no").drop("is_valid_json")
    )


def json_fields(files: DataFrame, paths: Mapping[str, str] | None = None) -> DataFrame:
    """Return the rows of :func:`json_records` with ``keep_empty``, parsing ``record`` into fields.

    The fields are the columns of :func:`extract_fields` or, without ``paths``, a ``fields`` map as
    in :func:`all_fields`, except that empty strings may appear in place of nulls. Arrays that match
    the schema are parsed directly; other files are split into JSON strings and parsed again.
    """
    passthrough_cols = [name for name in files.columns if name != "content"]
    record_type = _STRING_MAP_TYPE
    if paths is not None:
        record_type = _text_schema(
            path.split(".") for path in (*paths.values(), NUMBER_MARKER)
        )
    parsed, text = F.col("_parsed"), F.col("_text")
    zipped = F.arrays_zip(
        *[F.coalesce(name, F.array()).alias(name) for name in ("_parsed", "_text")]
    )

    def explode_records(df: DataFrame) -> DataFrame:
        return (
            df.withColumn("_parsed", _parse_whole_file(F.col("content"), record_type))
            .withColumn("_text", F.when(parsed.isNull(), record_texts("content")))
            .withColumn("is_valid_json", parsed.isNotNull() | text.isNotNull())
            .select(
                *passthrough_cols,
                "is_valid_json",
                F.posexplode_outer(zipped).alias("_index", "_it"),
            )
            .withColumn("record_no", F.col("_index").cast("bigint") + 1)
            .select(*passthrough_cols, "is_valid_json", "record_no", "_it.*")
        )

    records = split_into_records(files, explode_records)
    if paths is None:
        return records.withColumn("fields", F.coalesce(parsed, all_fields(text))).drop(
            parsed, text
        )
    return _with_fields(
        records, F.coalesce(parsed, F.from_json(text, record_type)), paths
    ).drop(text)


def _parse_whole_file(content: Column, record_type: MapType | StructType) -> Column:
    """Parse a file as an array of ``record_type``; return null on mismatch or if it needs markers.

    A struct type must include a field named ``NUMBER_MARKER``.
    """
    is_plain = content.rlike(_ARRAY_WITH_PLAIN_NUMBERS) & ~content.rlike(NUMBER_MARKER)
    # As in record_texts, the sentinel is only reached if the content is exactly one JSON value.
    prefix = f'{{"{NUMBER_MARKER}":['
    suffix = f',[{{"{NUMBER_MARKER}":"end"}}]]}}'
    schema = (
        StructType()
        .add(NUMBER_MARKER, ArrayType(ArrayType(record_type)))
        .add("misfit", StringType())
    )
    options = {**_STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "misfit"}
    parsed = F.from_json(
        F.concat(F.lit(prefix), content, F.lit(suffix)), schema, options
    )

    def extract_objects(wrapper: Column) -> Column:
        records, sentinel = (F.get(wrapper[NUMBER_MARKER], index) for index in (0, 1))
        is_valid = (
            wrapper["misfit"].isNull() & F.get(sentinel, 0)[NUMBER_MARKER].isNotNull()
        )
        return F.when(is_valid, F.filter(records, lambda record: record.isNotNull()))

    return F.when(is_plain, evaluate_once(parsed, extract_objects))


def rejection_reason() -> Column:
    """Return why a file read with ``keep_empty`` yielded no records, or null for a record row."""
    reason = F.when(F.col("is_valid_json"), "no_records").otherwise("invalid_json")
    return F.when(F.col("record_no").isNull(), reason)


def files_without_records(records: DataFrame) -> DataFrame:
    """Return the files read with ``keep_empty`` that yielded no records, with the reason."""
    return records.filter("record_no IS NULL").select(
        "file_no", "path", rejection_reason().alias("reason")
    )


def extract_fields(records: DataFrame, paths: Mapping[str, str]) -> DataFrame:
    """Add a string column per entry in ``paths``, extracted from that dotted path in ``record``.

    A missing key, JSON null, empty string or non-object parent yields null. Non-string values are
    serialized as compact JSON with their original number literals.
    """
    parsed = F.from_json(
        "record", _text_schema(path.split(".") for path in paths.values())
    )
    return _with_fields(records, parsed, paths)


def _with_fields(
    records: DataFrame, parsed: Column, paths: Mapping[str, str]
) -> DataFrame:
    fields = {
        name: null_if_empty(restore_number_literals(F.col(f"_parsed.{path}")))
        for name, path in paths.items()
    }
    # The explode is an optimizer barrier that stops filters on the fields from repeating the parse.
    parsed_df = records.withColumn("_parsed", F.explode(F.array(parsed)))
    return parsed_df.withColumns(fields).drop("_parsed")


def _text_schema(paths: Iterable[Sequence[str]]) -> StructType:
    children: dict[str, list[Sequence[str]]] = {}
    for key, *rest in paths:
        children.setdefault(key, []).extend([rest] if rest else [])
    return StructType(
        [
            StructField(key, _text_schema(subpaths) if subpaths else StringType())
            for key, subpaths in children.items()
        ]
    )


def all_fields(record: ColumnOrName) -> Column:
    """Return a record's top-level fields as a string map, converting empty strings to null."""
    record = column(record)
    fields = F.from_json(record, "map<string,string>")
    rekeyed = F.transform_keys(fields, lambda key, _: restore_number_literals(key))
    fields = F.when(record.contains(_ESCAPED_MARKER), rekeyed).otherwise(fields)
    return F.transform_values(
        fields, lambda _, value: null_if_empty(restore_number_literals(value))
    )


def string_valued_keys(record: ColumnOrName, fields: ColumnOrName) -> Column:
    """Return the keys in a record's :func:`all_fields` whose values are non-empty JSON strings."""
    key_or_number = f'{_STRING}:|"{NUMBER_MARKER}{_NUMBER}"'
    masked = F.regexp_replace(
        column(record), f'({key_or_number})|(?=(")){_STRING}', "$1$2$2"
    )
    masked_values = F.map_values(F.from_json(masked, "map<string,string>"))

    def key_if_string(entry: Column, masked_value: Column) -> Column:
        return F.when(entry["value"].isNotNull() & (masked_value == ""), entry["key"])

    return F.array_compact(
        F.zip_with(F.map_entries(column(fields)), masked_values, key_if_string)
    )


def read_keyed_json(
    spark: SparkSession, path: str, types: Mapping[str, str]
) -> DataFrame:
    """Load a ``{key: {field: value}}`` document as a table, failing on malformed JSON.

    The first entry of ``types`` names the key column and the rest define the fields.
    """
    key, *fields = types
    schema = f"map<string, struct<{to_ddl({name: types[name] for name in fields})}>>"
    entries = F.from_json("value", schema, {"mode": "FAILFAST"})
    documents = spark.read.text(path, wholetext=True)
    return documents.select(F.explode(entries).alias(key, "_entry")).select(
        key, "_entry.*"
    )
