"""Archives of page files. The page bodies are made up for the tests, some of them broken off on purpose."""

from __future__ import annotations

import datetime as dt

from brewlake.sources import archive

DAYS = [dt.date(2026, 1, 1), dt.date(2026, 1, 2)]
AT = dt.datetime(2026, 1, 3)
BODIES = {(DAYS[0], 1): '[{"id": "a"', (DAYS[0], 2): "[]", (DAYS[1], 1): " \r\n\t[ ]\u2028é🍺\n", (DAYS[1], 7): ""}


def _pages(spark, bodies):
    return spark.createDataFrame([(d, p, AT, b) for (d, p), b in bodies.items()], "snapshot_date date, page int, landed_at timestamp, body string")


def _bodies(files):
    return {(r.snapshot_date, r.page): bytes(r.body).decode() for r in files.collect()}


def test_pages_come_back_unchanged_and_days_are_replaced_alone(spark, tmp_path):
    root, packed = f"{tmp_path}/bronze", f"{tmp_path}/archive"
    archive.land_and_archive(spark, _pages(spark, BODIES), root, packed, f"{tmp_path}/r1")
    assert not list((tmp_path / "bronze").glob("2026/*/*/page_*"))
    assert _bodies(archive.restore_pages(spark, packed, f"{tmp_path}/back1", f"{tmp_path}/r2")) == BODIES
    archive.land_and_archive(spark, _pages(spark, {(DAYS[1], 3): "[1]"}), root, packed, f"{tmp_path}/r3")
    expected = {k: v for k, v in BODIES.items() if k[0] == DAYS[0]} | {(DAYS[1], 3): "[1]"}
    assert _bodies(archive.restore_pages(spark, packed, f"{tmp_path}/back2", f"{tmp_path}/r4")) == expected


def test_a_day_whose_archive_differs_keeps_its_files(spark, tmp_path, monkeypatch):
    root, packed = f"{tmp_path}/bronze", f"{tmp_path}/archive"
    pack = archive.pack_days

    def damaged(spark, root, landed, target):
        pack(spark, root, landed, target)
        (tmp_path / "bronze/2026/01/02/page_7.json").write_text("not what was packed")
        (tmp_path / "bronze/2026/01/02/.page_7.json.crc").unlink(missing_ok=True)

    monkeypatch.setattr(archive, "pack_days", damaged)
    archive.land_and_archive(spark, _pages(spark, BODIES), root, packed, f"{tmp_path}/r")
    assert sorted(p.name for p in (tmp_path / "bronze").glob("2026/*/*/page_*")) == ["page_1.json", "page_7.json"]
