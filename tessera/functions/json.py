"""JSON expressions over JSON text columns.

Values are read with ``get_json_object`` or through ``VARIANT`` when the JSON
type of a value matters (the number 1 differs from the string "1").
"""

from __future__ import annotations

import json
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

_NUMERIC_KINDS = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE")
_END = "end of the document"


def _path(key: str) -> str:
    return "$['" + key.replace("\\", "\\\\").replace("'", "\\'") + "']"


def json_document(doc: Column) -> Column:
    """``doc`` as a variant; NULL unless the whole text is one JSON value.

    The parser ignores what follows a value, so the text is read as the first item of an
    array whose second one must be found again.
    """
    items = F.try_parse_json(F.concat(F.lit("["), doc, F.lit(f', "{_END}"]')))
    return F.when(F.try_variant_get(items, "$[1]", "string") == _END, F.try_variant_get(items, "$[0]", "variant"))


def json_text(doc: Column, key: str) -> Column:
    """``doc ->> key``: the top-level field as text; NULL if missing or null."""
    return F.get_json_object(doc, _path(key))


def json_plain(doc: Column, key: str) -> Column:
    """Like ``json_text``, with numbers in plain notation and all their digits; NULL
    where the text as a whole is no JSON."""
    parsed = json_document(doc)
    return F.coalesce(F.try_variant_get(parsed, _path(key), "string"), F.when(parsed.isNotNull(), json_text(doc, key)))


def json_decimal(doc: Column, key: str, as_type: str = "decimal(38,2)") -> Column:
    """A top-level field as a decimal: a JSON number or numeric text counts.

    A missing key, JSON null, other text or unparsable JSON gives NULL; the
    cast rounds half up to the scale of ``as_type``.
    """
    return json_plain(doc, key).try_cast(as_type)


def json_object(*pairs: tuple[str, Column]) -> Column:
    """A JSON object from (key, value) pairs, NULL values kept as ``null``."""
    return F.to_json(F.struct(*[v.alias(k) for k, v in pairs]), {"ignoreNullFields": "false"})


def json_contains(doc: Column, pairs: dict) -> Column:
    """``doc @> pairs`` for a flat object ``pairs``; never NULL.

    Each key must be present at top level with an equal value of the same JSON
    type: numbers compare by value, strings exactly, booleans and null by
    kind.  NULL or unparsable text and non-objects never match.
    """
    v = json_document(doc)
    cond = F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))
    for key, want in pairs.items():
        path = _path(key)
        field = F.try_variant_get(v, path, "variant")
        kind = F.schema_of_variant(field)
        if want is None:
            test = F.is_variant_null(field)
        elif isinstance(want, bool):
            test = (kind == "BOOLEAN") & (F.try_variant_get(v, path, "boolean") == F.lit(want))
        elif isinstance(want, (int, float, Decimal)):
            is_num = kind.isin(*_NUMERIC_KINDS) | kind.startswith("DECIMAL")
            target = Decimal(str(want))
            exact = F.try_variant_get(v, path, "decimal(38,18)") == F.lit(target).cast("decimal(38,18)")
            approx = F.try_variant_get(v, path, "double") == F.lit(float(want))
            test = is_num & F.coalesce(exact, approx)
        elif isinstance(want, str):
            test = (kind == "STRING") & (F.try_variant_get(v, path, "string") == F.lit(want))
        else:
            # nested values compare as canonical JSON text
            test = F.to_json(field) == F.lit(json.dumps(want, separators=(",", ":")))
        cond = cond & F.coalesce(test, F.lit(False))
    return cond
