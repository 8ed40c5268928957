"""Decode stored weather API responses with Spark's JSON variant functions.

Bodies are parsed once with ``try_parse_json`` (a malformed or truncated body
gives null instead of failing the task); fields are read with
``try_variant_get`` and their JSON type with ``schema_of_variant``, all inside
the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Defaults of the legacy provider for an absent field: temperature, humidity, rainfall.
LEGACY_DEFAULTS = {"temp_c": 25.0, "humidity": 50.0, "precip_mm": 0.0}
# Variant type names that count as JSON numbers.
NUMBER_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"
DECIMAL_TEXT = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$"


def parsed_body(body: Column | str = "body") -> Column:
    """The single JSON value that ``body`` holds, else null.

    The parser stops after the first value.  Inside brackets the whole body has
    to be one list element, so text after the value rejects it.  A body that closes
    the bracket itself is caught by putting it in braces as well: no text closes both.
    """
    b = F.col(body) if isinstance(body, str) else body
    listed = F.call_function("try_parse_json", F.concat(F.lit("["), b, F.lit("]")))
    first, second = (F.call_function("variant_get", listed, F.lit(f"$[{i}]"), F.lit("variant")) for i in (0, 1))
    field = F.call_function("try_parse_json", F.concat(F.lit('{"v":'), b, F.lit("}")))
    return F.when(second.isNull() & field.isNotNull(), first)


# JSON paths each provider's reading comes from: temperature, humidity, rainfall.
PRIMARY_PATHS = ["$.main.temp", "$.main.humidity", "$['rain']['1h']"]
LEGACY_PATHS = ["$.current.temp_c", "$.current.humidity", "$.current.precip_mm"]


def reading_fields(provider: Column, v: Column) -> Column:
    """The three reading fields of a parsed body, each read once, as a struct.

    For field i: ``t<i>`` its JSON type name (null when absent, 'VOID' for
    JSON null), ``d<i>`` its value as a double, ``s<i>`` its value as text;
    plus ``obj``, whether the body is a JSON object, and for the legacy provider
    whether ``current`` is an object or absent.  Paths follow the
    provider.  Callers materialize this struct once per row and decode from
    it, so no field is parsed twice.
    """
    def kind(x: Column) -> Column:
        return F.call_function("schema_of_variant", x)

    current = kind(F.call_function("variant_get", v, F.lit("$.current"), F.lit("variant")))
    readable = (provider == F.lit("primary")) | current.isNull() | current.startswith("OBJECT")
    fields = [F.coalesce(kind(v).startswith("OBJECT") & readable, F.lit(False)).alias("obj")]
    for i, (pp, lp) in enumerate(zip(PRIMARY_PATHS, LEGACY_PATHS)):
        # Literal paths (compiled once), chosen per row by provider.
        sub = F.when(
            provider == F.lit("primary"), F.call_function("variant_get", v, F.lit(pp), F.lit("variant"))
        ).otherwise(F.call_function("variant_get", v, F.lit(lp), F.lit("variant")))
        fields += [
            F.call_function("schema_of_variant", sub).alias(f"t{i}"),
            F.call_function("try_variant_get", sub, F.lit("$"), F.lit("double")).alias(f"d{i}"),
            F.call_function("try_variant_get", sub, F.lit("$"), F.lit("string")).alias(f"s{i}"),
        ]
    return F.struct(*fields)


def _num_or_null(tp: Column) -> Column:
    return tp.isNotNull() & (tp.rlike(NUMBER_TYPES) | (tp == F.lit("VOID")))


def _reading(ok: Column, values: list[Column]) -> Column:
    """Struct of the three values and ``decoded``; without ``ok`` the values are null.

    One condition chooses the whole struct, so its patterns are matched once a response.
    """
    names = ["temperature", "humidity", "rainfall"]
    found = F.struct(*[v.alias(n) for v, n in zip(values, names)], F.lit(True).alias("decoded"))
    none = F.struct(*[F.lit(None).cast("double").alias(n) for n in names], F.lit(False).alias("decoded"))
    return F.when(ok, found).otherwise(none)


def decode_primary(status: Column, f: Column) -> Column:
    """Struct (temperature, humidity, rainfall, decoded) of a primary-provider response.

    ``f`` holds the materialized ``reading_fields``.  Decoded when status is
    200, the body is a JSON object and ``main.temp`` and ``main.humidity`` are
    present as numbers or JSON null.  Rainfall is ``rain.1h``: 0.0 when
    absent, null when JSON null; any other present non-number rejects the
    reading.  A rejected reading has three nulls.
    """
    t0, t1, t2 = f["t0"], f["t1"], f["t2"]
    ok = (
        (status == F.lit(200))
        & f["obj"]
        & _num_or_null(t0)
        & _num_or_null(t1)
        & (t2.isNull() | _num_or_null(t2))
    )
    ok = F.coalesce(ok, F.lit(False))
    rain = F.when(t2.isNull(), F.lit(0.0)).otherwise(f["d2"])
    return _reading(ok, [f["d0"], f["d1"], rain])


def decode_legacy(status: Column, f: Column) -> Column:
    """Struct (temperature, humidity, rainfall, decoded) of a legacy-provider response.

    ``f`` holds the materialized ``reading_fields``.  Each of
    ``current.temp_c``, ``current.humidity`` and ``current.precip_mm`` is a
    JSON number, a string holding a decimal number (spaces allowed), or
    absent (the provider's default 25, 50, 0).  Any other value (other text,
    JSON null, object, array, boolean) rejects the whole reading.
    """
    values, ok = [], (status == F.lit(200)) & f["obj"]
    for i, default in enumerate(LEGACY_DEFAULTS.values()):
        tp, text = f[f"t{i}"], f[f"s{i}"]
        is_num = tp.rlike(NUMBER_TYPES)
        is_text_num = (tp == F.lit("STRING")) & text.rlike(DECIMAL_TEXT)
        ok = ok & (tp.isNull() | is_num | is_text_num)
        values.append(
            F.when(tp.isNull(), F.lit(default))
            .when(is_num, f[f"d{i}"])
            .when(is_text_num, F.trim(text).try_cast("double"))
        )
    ok = F.coalesce(ok, F.lit(False))
    return _reading(ok, values)


def weather_status(status: Column, decoded: Column) -> Column:
    """Outcome of a fetch: no_response, rate_limited, http_error, unparseable or ok."""
    return (
        F.when(status.isNull(), F.lit("no_response"))
        .when(status == F.lit(429), F.lit("rate_limited"))
        .when(status != F.lit(200), F.lit("http_error"))
        .when(~decoded, F.lit("unparseable"))
        .otherwise(F.lit("ok"))
    )
