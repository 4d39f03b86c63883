import random
from datetime import datetime, timedelta

import pytest

from citylens.plans.catalog import changes as ch
from citylens.plans.catalog.history import album_history, replay_changes
from citylens.plans.catalog.models import model_b
from row_comparison import assert_same_rows


def replay_one_by_one(changes, model):
    """The same edits as a plain loop over a dictionary of albums."""
    names = {r.id: r.name for r in model.artist.collect()}
    genres = {r.genre for r in model.genre.collect()}
    links = {}
    for r in model.album_genre.collect():
        links.setdefault(r.album_id, set()).add(r.genre)
    current, closed, versions = {}, [], {}
    for r in model.album.collect():
        current[r.id] = [r.title, names[r.artist_id], r.year, sorted(links.get(r.id, ())), None]
        versions[r.id] = 1
    highest, rejected = max(current, default=0), {}

    def close(album, when):
        closed.append((album, versions[album], *current.pop(album), when))

    for c in sorted(changes.collect(), key=lambda c: (c.submitted_at, c.change_id)):
        why = set()
        year, items = (c.year or "").strip(" "), [g.strip(" ") for g in c.genres.split(",")] if c.genres is not None else [""]
        if c.op not in ("insert", "modify", "delete"):
            why.add("bad_op")
        elif c.op != "insert" and c.album_id is None:
            why.add("no_album")
        elif c.op == "modify" and c.album_id not in current:
            why.add("unknown_album")
        if c.op in ("insert", "modify"):
            why |= {"empty_title"} if not c.title else set()
            why |= {"unknown_artist"} if c.artist_name not in names.values() else set()
            why |= {"bad_year"} if not (year.isascii() and year.isdigit() and len(year) <= 4) else set()
            why |= {"bad_genres"} if len(set(items)) < len(items) or not set(items) <= genres else set()
        if why:
            rejected[c.change_id] = sorted(why)
            continue
        if c.op != "insert" and c.album_id in current:
            close(c.album_id, c.submitted_at)
        if c.op != "delete":
            album = c.album_id if c.op == "modify" else highest + 1
            highest = max(highest, album)
            versions[album] = versions.get(album, 0) + 1
            current[album] = [c.title, c.artist_name, int(year), sorted(items), c.submitted_at]
    return closed + [(a, versions[a], *v, None) for a, v in current.items()], rejected


def dependent_edits(spark, model, n):
    """Random edits, many of them of albums that earlier edits made; all are made up for the test."""
    rng, start = random.Random(3), datetime(2026, 3, 1)
    albums = [r.id for r in model.album.select("id").collect()]
    top, artists, genres = max(albums), [r.name for r in model.artist.limit(5).collect()], [r.genre for r in model.genre.collect()]
    pool = [*albums[:5], *range(top + 1, top + n // 4), top + 10_000, None]
    rows = []
    for i in range(n):
        op = rng.choice(["insert", "insert", *["modify"] * 12, "delete", "Modify", None])
        rows.append((
            i, op, None if op == "insert" else rng.choice([*[top + 1] * 20, *pool]), rng.choice(["New", "Newer", "Newest", "Latest", ""]), rng.choice([*artists, "nobody"]),
            rng.choice(["1999", " 2001 ", "20190", "7", "2005"]), rng.choice([", ".join(rng.sample(genres, 2)), genres[0], None, f"{genres[0]},"]),
            start + timedelta(hours=rng.randrange(n // 3)),
        ))
    return spark.createDataFrame(rows, CHANGES)


CHANGES = "change_id long, op string, album_id long, title string, artist_name string, year string, genres string, submitted_at timestamp_ntz"


def test_edits_that_build_on_each_other(spark, small_dir):
    model = model_b(spark, small_dir)
    changes = dependent_edits(spark, model, 400)
    want, rejected = replay_one_by_one(changes, model)
    history = replay_changes(changes, model)
    assert_same_rows(history.versions, want)
    assert {r.change_id: r.reasons for r in history.rejected.collect()} == rejected
    assert max(v[1] for v in want) >= 4 and {"unknown_album"} <= {r for why in rejected.values() for r in why}
    nothing = replay_changes(changes.limit(0), model)
    assert nothing.versions.count() == model.album.count() and nothing.rejected.count() == 0


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_submitted_edits(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    want, _ = replay_one_by_one(ch.album_changes(spark, data_dir), model_b(spark, data_dir))
    assert_same_rows(album_history(spark, data_dir), want)
