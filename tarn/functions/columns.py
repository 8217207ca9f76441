"""Column expressions shared by the bookstore jobs.

All are built-in Spark expressions, so they stay inside whole-stage codegen and
are safe on dirty input under ANSI mode.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampNTZType

SECONDS_PER_DAY = 86400

# Schema of a customer profile, fields in alphabetical order as Spark's JSON
# schema inference produces them.
PROFILE_SCHEMA = StructType(
    [
        StructField(
            "address",
            StructType(
                [
                    StructField("city", StringType()),
                    StructField("country", StringType()),
                    StructField("street", StringType()),
                ]
            ),
        ),
        StructField("first_name", StringType()),
        StructField("gender", StringType()),
        StructField("last_name", StringType()),
    ]
)

# One made-up profile used to derive the profile schema from a sample.
SAMPLE_PROFILE = (
    '{"first_name": "Ada", "last_name": "Stone", "gender": "Female", '
    '"address": {"street": "1 Main Street", "city": "Springfield", "country": "Nowhere"}}'
)


STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
#: A finite number in decimal notation.
NUMBER = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"


def epoch_to_timestamp(c: Column | str) -> Column:
    """Epoch seconds as a timestamp (an instant; independent of the session zone)."""
    return F.timestamp_seconds(F.col(c) if isinstance(c, str) else c)


def epoch_to_utc_day(c: Column | str) -> Column:
    """Epoch seconds truncated to midnight UTC, as a timestamp.

    Pure integer arithmetic, so the result does not depend on the session
    time zone the way ``date_trunc`` does.
    """
    col = F.col(c) if isinstance(c, str) else c
    return F.timestamp_seconds(col - F.pmod(col, F.lit(SECONDS_PER_DAY)))


def utc_instant(df: DataFrame, name: str) -> Column:
    """Column ``name`` as an instant; a time without a zone is UTC, whatever the session's zone."""
    time = F.col(name)
    if not isinstance(df.schema[name].dataType, TimestampNTZType):
        return time
    minutes = (F.unix_date(F.to_date(time)).cast("long") * 24 + F.hour(time)) * 60 + F.minute(time)
    micros = (F.extract(F.lit("SECOND"), time) * 1_000_000).cast("long")
    return F.timestamp_micros(minutes * 60_000_000 + micros)


def whole_json(c: Column | str) -> Column:
    """JSON text that holds exactly one value; other text becomes ``{``, which no parser accepts.

    Spark's JSON functions read the first value of a text and ignore what
    follows it, and they accept single quotes.  As the only element of an
    array, a valid text still parses, also strictly.  Text with brackets could
    end that array early, so it must parse as the member of an object as well.
    """
    col = F.col(c) if isinstance(c, str) else c
    element = F.from_json(F.concat(F.lit("["), col, F.lit("]")), "array<string>", STRICT_JSON)
    member = F.from_json(F.concat(F.lit('{"v":'), col, F.lit("}")), "struct<v: string>", {**STRICT_JSON, "mode": "PERMISSIVE"})
    single = (F.size(element) == 1) & (~F.contains(col, F.lit("]")) | member["v"].isNotNull())
    return F.when(single, col).when(col.isNotNull(), F.lit("{"))


def parse_profile(c: Column | str) -> Column:
    """Parse profile JSON text into :data:`PROFILE_SCHEMA`.

    NULL text gives NULL; text that is not valid JSON gives a struct of NULLs;
    keys match case-sensitively and extra keys are ignored.
    """
    return F.from_json(whole_json(c), PROFILE_SCHEMA)


def parse_profile_with_sample_schema(c: Column | str, sample: str = SAMPLE_PROFILE) -> Column:
    """Parse profile JSON with the schema Spark infers from one sample document."""
    return F.from_json(whole_json(c), F.schema_of_json(F.lit(sample)))


def rating_value(c: Column | str) -> Column:
    """Rating text as a double: surrounding spaces ignored; NULL for text that is not a finite decimal number."""
    text = F.trim(c)
    value = F.when(text.rlike(NUMBER), text.try_cast("double"))
    return F.when(F.abs(value) < float("inf"), value)


def lines_with_copies(books: Column | str, min_copies: int = 2) -> Column:
    """Order lines whose quantity is at least ``min_copies`` (NULL quantity fails)."""
    col = F.col(books) if isinstance(books, str) else books
    return F.filter(col, lambda b: b["quantity"] >= F.lit(min_copies))


def discounted_subtotals(books: Column | str, keep: str = "0.8") -> Column:
    """Each line's subtotal times ``keep``, exact in decimal, truncated to INT."""
    col = F.col(books) if isinstance(books, str) else books
    factor = F.lit(Decimal(keep))
    return F.transform(col, lambda b: (b["subtotal"] * factor).cast("int"))
