"""Request bodies in both formats, with made-up texts that are hard to carry and bodies that are broken on purpose."""

from __future__ import annotations

import json
from urllib.parse import quote, quote_plus

from slotwise.sources.requests import FORM_FIELDS, parse_bodies

TEXTS = ["1,2 , 3", "", "a+b&c=d%20%", 'say "yes"\\', "ação\tnova\nlinha", "  é 日本 🚚", " ", "null", "x" * 50_000, "�"]
BROKEN = [("json", '{"note": "a"'), ("json", "[1]"), ("json", "{'note': 'a'}"), ("json", '{"note": "a"} x'), ("json", '{"note": "a"}] x'), ("json", '{"note": "a"}} x'), ("json", '{"note": "a"},{}'), ("json", ""), ("json", None), ("form", "note=%zz"),
          ("form", "note=%"), ("form", "order_ids=1&note=%ff%fe"), ("form", None), ("xml", "<a/>"), (None, "note=a")]


def test_both_formats_give_the_text_sent(spark):
    rows, want = [], {}
    for i, text in enumerate(TEXTS):
        fields = dict(zip(FORM_FIELDS, TEXTS[i:] + TEXTS[:i]))
        if i % 3 == 0:
            del fields["slot_end"], fields["note"]
        bodies = [("json", json.dumps(fields)), ("json", json.dumps(fields, ensure_ascii=False)),
                  ("form", "&".join(f"{k}={quote_plus(v)}" for k, v in fields.items())), ("form", "&".join(f"{k}={quote(v)}" for k, v in reversed(fields.items())) + "&")]
        for body in bodies:
            want[len(rows)] = tuple(fields.get(k, "" if k == "note" else None) for k in FORM_FIELDS)
            rows.append((len(rows), *body))
    broken = [(1000 + i, *b) for i, b in enumerate(BROKEN)]
    got = {r.request_id: r for r in parse_bodies(spark.createDataFrame(rows + broken, "request_id long, body_format string, body string")).collect()}
    assert len(got) == len(rows) + len(broken)
    for i, fields in want.items():
        assert got[i].readable and tuple(got[i])[3:] == fields, rows[i]
    for i, *body in broken:
        assert tuple(got[i])[2:] == (False, None, None, None, None, None), body


def test_fields_left_out_and_repeated(spark):
    rows = [(1, "json", '{"note": null, "order_ids": 7, "extra": {"a": 1}}'), (2, "form", "order_ids=7&order_ids=8&extra&note"), (3, "form", ""), (4, "json", "{}")]
    got = {r.request_id: tuple(r)[2:] for r in parse_bodies(spark.createDataFrame(rows, "request_id long, body_format string, body string")).collect()}
    assert got == {1: (True, "7", None, None, None, ""), 2: (True, "7", None, None, None, ""), 3: (True, None, None, None, None, ""), 4: (True, None, None, None, None, "")}
