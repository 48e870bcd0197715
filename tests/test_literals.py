"""Python-literal payload decoding: exact round trips of generated items, and bad values flagged."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from pyspark.sql import functions as F

from leadloom.functions.literals import decode_post_items, decode_text

TEXT = st.one_of(st.none(), st.text(alphabet=st.characters(codec="utf-8"), max_size=12))
ENTRY = st.fixed_dictionaries(
    {
        "type": st.one_of(st.none(), st.sampled_from(["video", "image", "document"])),
        "duration": st.one_of(st.none(), st.floats(allow_nan=False, allow_infinity=False, width=32)),
        "mime_type": TEXT,
        "thumbnail": TEXT,
        "video_url": TEXT,
        "url": TEXT,
    }
)
ITEM = st.fixed_dictionaries({"post": st.fixed_dictionaries({"url": TEXT}), "media": st.one_of(st.none(), st.lists(ENTRY, max_size=3))})


@settings(max_examples=150, deadline=None)
@given(st.lists(ITEM, max_size=4))
def test_round_trip_of_python_repr(items):
    decoded = decode_text(repr(items))
    assert decoded["ok"]
    assert len(decoded["items"]) == len(items)
    for pos, (src, out) in enumerate(zip(items, decoded["items"])):
        assert out["item_pos"] == pos and out["valid"]
        assert out["post_url"] == src["post"]["url"]
        if src["media"] is None:
            assert out["media"] is None
        else:
            assert [dict(m) for m in out["media"]] == [
                {**m, "duration": None if m["duration"] is None else float(m["duration"])} for m in src["media"]
            ]


def test_nan_none_and_bad_values():
    text = "[{'post': {'url': \"it's, quoted\"}, 'media': nan}, {'post': None, 'media': [{'type': 'video', 'duration': 'abc'}]}, 5]"
    d = decode_text(text)
    assert d["ok"]
    first, second, third = d["items"]
    assert first == {"item_pos": 0, "post_url": "it's, quoted", "media": None, "valid": True}
    assert second["valid"] is False and second["media"][0]["duration"] is None and second["media"][0]["type"] == "video"
    assert third["valid"] is False


def test_unparsable_text():
    assert decode_text("[{'post': ")["ok"] is False
    assert decode_text("__import__('os')")["ok"] is False
    assert decode_text("{'post': 1}")["ok"] is False


def test_half_an_emoji_makes_its_field_invalid(spark):
    # A made-up payload whose text was cut inside an emoji.
    df = spark.createDataFrame([(r"[{'post': {'url': '\ud83d'}, 'media': None}, {'post': {'url': 'u'}, 'media': None}]",)], "t STRING")
    items = df.select(decode_post_items(F.col("t")).alias("d")).first()["d"]["items"]
    assert [(i["post_url"], i["valid"]) for i in items] == [(None, False), ("u", True)]
