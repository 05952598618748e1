"""Saved parts with rows that do not fit their header are skipped whole (made-up files)."""

import logging

import pytest

from encore.sources import read_saved_parts, schemas


def test_broken_part_is_skipped_with_a_warning(spark, tmp_path, caplog):
    folder = tmp_path / "some [saved] 100% parts"
    folder.mkdir()
    (folder / "good.csv").write_text('user,genre,play_count\nu1,"a, ""b""\nc",3\nu2,,\n')
    (folder / "other order.csv").write_text("genre,user,play_count\npop,u3,4\n")
    (folder / "broken [1].csv").write_text("user,genre,play_count\nu4,pop,5\nu5,pop,5,6,7\nu6\n")
    with caplog.at_level(logging.WARNING):
        rows = read_saved_parts(spark, str(folder).replace("[", "\\[").replace("]", "\\]"), schemas.FAV_GENRE_SAVED).collect()
    assert sorted((tuple(r) for r in rows), key=str) == [("u1", 'a, "b"\nc', 3), ("u2", None, None), ("u3", "pop", 4)]
    assert "broken" in caplog.text


def test_only_broken_parts_fail(spark, tmp_path):
    (tmp_path / "broken.csv").write_text("user,genre,play_count\nu4\n")
    with pytest.raises(ValueError):
        read_saved_parts(spark, str(tmp_path), schemas.FAV_GENRE_SAVED)
