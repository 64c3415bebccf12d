"""Test profile cleaning. All profiles and misspellings are synthetic."""

from kithlens.plans import quality, queries
from kithlens.sources.tables import load_tables
from tests.support import to_multiset, table


def test_variant_spellings_are_normalized_to_reference_values(spark):
    nationalities_df = table(
        spark, "nationality_list", [("Welsh ",), ("R\u00e9unionese",)]
    )
    hobbies_df = table(
        spark,
        "hobby_list",
        [("Kite mending", "a"), ("Kite mending", "b"), ("Chess", "a")],
    )
    raw_profiles = [
        (1, "Ann Lee", "Welsh ", 50, "Chess"),
        (2, " Bo  Diaz ", "WELSH", 51, "kite  mending"),
        (3, "N/A", "r\u00e9unionese", 0, "  "),
        (4, None, "Reunionese", None, " Unlisted hobby"),
        (5, None, None, None, None),
    ]
    assert to_multiset(
        quality.clean_profiles(
            table(spark, "profiles", raw_profiles), nationalities_df, hobbies_df
        )
    ) == to_multiset(
        [
            (1, "Ann Lee", "Welsh ", 50, "Chess", False),
            (2, "Bo Diaz", "Welsh ", None, "Kite mending", True),
            (3, None, "R\u00e9unionese", None, None, True),
            (4, None, "Reunionese", None, "Unlisted hobby", True),
            (5, None, None, None, None, False),
        ]
    )


def test_cleaning_preserves_all_profiles_and_is_idempotent(spark, odd_dir):
    profiles_df, *reference_dfs = load_tables(
        spark, odd_dir, "profiles", "nationality_list", "hobby_list"
    )
    cleaned_df = queries.clean_profiles(spark, odd_dir)
    assert to_multiset(cleaned_df.select("id")) == to_multiset(profiles_df.select("id"))
    assert (
        cleaned_df.select("nationality").distinct().count()
        < profiles_df.select("nationality").distinct().count()
    )
    assert (
        quality.clean_profiles(cleaned_df.drop("repaired"), *reference_dfs)
        .filter("repaired")
        .isEmpty()
    )
