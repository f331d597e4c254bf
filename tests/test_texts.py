from datetime import datetime, timedelta, timezone

from tideline.plans import leagues, texts


def test_tokens_follow_java_split(spark, tables):
    # Documents made up for the test: empty, only spaces, inner doubled space, tab and Unicode.
    docs = [(1, "", "en", "s", 0), (2, "   ", "en", "s", 3), (3, "a  b ", "en", "s", 5),
            (4, " x\tyé", "en", "s", 5), (5, None, "en", "s", 0)]
    folder = tables({"documents": docs})
    got = sorted((r.doc_id, r.position, r.word) for r in texts.document_tokens(spark, folder).collect())
    assert got == [(1, 0, ""), (3, 0, "a"), (3, 1, ""), (3, 2, "b"), (4, 0, ""), (4, 1, "x"), (4, 2, "yé")]


def test_season_counts_keep_names_exact(spark, tables):
    # Season lines made up for the test, with non-ASCII names and a tie.
    rows = [("NBA1990-91", "迈克尔", "1", 1, 1.0, 1.0, 1.0, 1.0, 1.0)] * 3 + \
           [("NBA1991-92", "Zoë", "1", 1, None, None, None, None, None)] * 2 + \
           [("NBA1992-93", "zoë", "1", 1, None, None, None, None, None)] * 2
    folder = tables({"player_seasons": rows})
    got = {r.player: r.num for r in leagues.player_season_counts(spark, folder).collect()}
    assert got == {"迈克尔": 3, "Zoë": 2, "zoë": 2}


def test_line_separator_after_a_space_is_a_token(spark, tables):
    folder = tables({"documents": [(1, "foo \u2028", "en", "s", 5)]})
    assert [r.word for r in texts.document_tokens(spark, folder).orderBy("position").collect()] == ["foo", "\u2028"]
