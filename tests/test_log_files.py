"""Log files written by hand, with lines that are broken on purpose."""

import json

from dayloom import params
from dayloom.plans import pipeline as P
from dayloom.plans.warehouse import Warehouse

PROPERTIES = {"device_id": "d1", "os": None, "version_type": "ai_fashion"}


def test_each_line_is_kept_or_refused(spark, tmp_path):
    good = {"logAt": "1730000000000", "event_name": "c_like", "properties": PROPERTIES, "args": {"post": ["a", 1.5], "page_key": "é"}}
    lines = [json.dumps(good), json.dumps(good), "", "  ", '{"properties": {}}', '{"properties": {}, "args": null}', '{"properties": "x"}', '{"args": {}}',
             '{"properties": {}, "ext": [1]}', '{"properties": {}, "logAt": "soon"}', '{"properties": {}, "args": {"a"', "[1]", "null", "7"]
    folder = tmp_path / "in" / "archived" / "2024-10-27"
    folder.mkdir(parents=True)
    (folder / "a b+c.log").write_text("\n".join(lines), "utf-8")
    (folder / "other.log").write_text("no line\n", "utf-8")
    (folder / "a.log.tmp").write_text(lines[0], "utf-8")
    (tmp_path / "in" / "b.log").write_text(lines[0], "utf-8")
    wh = Warehouse(spark, f"{tmp_path}/wh")
    for _ in range(2):
        P.load_log_files(wh, f"{tmp_path}/in", params.RUN_TS)
        raw = wh.table(P.RAW).select("oss_key", "event_name", "prop_device_id", "prop_os", "args_post", "args_page_key", "logAt").collect()
        key = "archived/2024-10-27/a b+c.log"
        assert sorted(map(tuple, raw), key=repr) == [(key, "c_like", "d1", None, '["a",1.5]', "é", 1730000000000)] * 2 + [
            (key, None, None, None, "null", None, 1735862400000)]
        reasons = sorted(r.reason for r in wh.table(P.REJECTS).where("oss_key like '%c.log'").collect())
        assert reasons == ["args_invalid", "ext_invalid", "line_not_object", "line_not_object", "line_not_object", "line_not_object",
                           "logat_invalid", "properties_not_object", "properties_not_object"]
        ledger = {r.oss_key: tuple(r)[1:3] for r in wh.table(P.LEDGER).collect()}
        assert ledger == {key: (1, 0), "archived/2024-10-27/other.log": (1, 0)}
