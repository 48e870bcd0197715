"""Decoding of post-detail payloads that arrive as Python-literal text.

Some lookups land as the text form of a Python list of dicts (single or double quotes, ``None``,
``True``, ``False`` and ``nan``). JSON readers cannot take that text without damaging string
values, so it is parsed with Python's own literal grammar inside an Arrow-batched pandas UDF, on
executors, and checked against the declared item shape.
"""

from __future__ import annotations

import ast
import math

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from leadloom.functions.text import well_formed

_NAMES = {"None": None, "True": True, "False": False, "nan": None, "NaN": None}
_TEXT_FIELDS = ("type", "mime_type", "thumbnail", "video_url", "url")

DECODED_TYPE = (
    "STRUCT<ok: BOOLEAN, items: ARRAY<STRUCT<item_pos: INT, post_url: STRING, "
    "media: ARRAY<STRUCT<type: STRING, duration: DOUBLE, mime_type: STRING, thumbnail: STRING, "
    "video_url: STRING, url: STRING>>, valid: BOOLEAN>>>"
)


class _NotLiteral(ValueError):
    pass


def _value(node):
    """Evaluate a literal expression node; ``nan`` and ``None`` become None."""
    if isinstance(node, ast.Constant):
        v = node.value
        if isinstance(v, float) and math.isnan(v):
            return None
        return v
    if isinstance(node, ast.Name) and node.id in _NAMES:
        return _NAMES[node.id]
    if isinstance(node, (ast.List, ast.Tuple)):
        return [_value(e) for e in node.elts]
    if isinstance(node, ast.Dict):
        if any(k is None for k in node.keys):
            raise _NotLiteral("dict unpacking")
        return {_value(k): _value(v) for k, v in zip(node.keys, node.values)}
    if isinstance(node, ast.UnaryOp) and isinstance(node.op, (ast.USub, ast.UAdd)):
        inner = _value(node.operand)
        if isinstance(inner, (int, float)) and not isinstance(inner, bool):
            return -inner if isinstance(node.op, ast.USub) else inner
    raise _NotLiteral(type(node).__name__)


def parse_literal(text: str):
    """(True, value) for a Python literal text, (False, None) when it does not parse."""
    try:
        return True, _value(ast.parse(text.lstrip(" \t"), mode="eval").body)
    except (SyntaxError, TypeError, ValueError, RecursionError, MemoryError):
        return False, None


def _text(value, ok: list):
    if value is None or isinstance(value, str) and well_formed(value) == value:
        return value
    ok[0] = False
    return None


def _number(value, ok: list):
    if value is None:
        return None
    if isinstance(value, (int, float)) and not isinstance(value, bool):
        try:
            return float(value)
        except OverflowError:  # an integer beyond the range of a double
            pass
    ok[0] = False
    return None


def _media_entry(entry, ok: list):
    if entry is None:
        return None
    if not isinstance(entry, dict):
        ok[0] = False
        return None
    out = {f: _text(entry.get(f), ok) for f in _TEXT_FIELDS}
    out["duration"] = _number(entry.get("duration"), ok)
    return out


def decode_item(pos: int, element) -> dict:
    """One list element checked against the item shape; bad fields become NULL and mark it invalid."""
    ok = [True]
    if not isinstance(element, dict):
        return {"item_pos": pos, "post_url": None, "media": None, "valid": False}
    post = element.get("post")
    if post is None:
        post_url = None
    elif isinstance(post, dict):
        post_url = _text(post.get("url"), ok)
    else:
        ok[0] = False
        post_url = None
    media = element.get("media")
    if media is None:
        entries = None
    elif isinstance(media, list):
        entries = [_media_entry(m, ok) for m in media]
    else:
        ok[0] = False
        entries = None
    return {"item_pos": pos, "post_url": post_url, "media": entries, "valid": ok[0]}


def decode_text(text):
    """The decoded form of one payload text: ``{"ok": bool, "items": [...]}``."""
    if text is None:
        return {"ok": False, "items": None}
    parsed, value = parse_literal(text)
    if not parsed or not isinstance(value, list):
        return {"ok": False, "items": None}
    return {"ok": True, "items": [decode_item(i, e) for i, e in enumerate(value)]}


def _decode_batch(texts: pd.Series) -> pd.DataFrame:
    decoded = [decode_text(t) for t in texts]
    return pd.DataFrame({"ok": [d["ok"] for d in decoded], "items": [d["items"] for d in decoded]})


_UDF = []


def decode_post_items(text: Column) -> Column:
    """Column of ``STRUCT<ok, items>`` decoded from Python-literal item text."""
    if not _UDF:
        _UDF.append(F.pandas_udf(_decode_batch, DECODED_TYPE))
    return _UDF[0](text)
