"""The first stages keep clean texts and all columns of the documents."""

import random

import corpus_pipeline

from .conftest import SCHEMA, WORDS, prose

# Made-up words of a third language.
SPANISH = "el la casa agua no con piedra luz sobre jardín verde eran allí una".split()


def test_texts_in_three_known_languages_stay(spark):
    pick = random.Random(1)
    spanish = lambda words: " ".join(pick.choice(SPANISH) for _ in range(words))
    rows = [(i, prose(i, 60, lang) if lang in WORDS else spanish(60), lang, "a", 1) for i in range(90) for lang in [("en", "de", "es")[i % 3]]]
    mixed = "\n".join([prose(500, 40), prose(501, 34, "de"), spanish(40)])
    docs = spark.createDataFrame([*rows, (900, mixed, None, "a", 1), (901, "漢字" * 50, None, "a", 1)], SCHEMA)
    docs = docs.selectExpr("*", *[f"'kept' AS `{name}`" for name in ("language", "mix", "_pass", "removed_lines", "served")])
    found = docs
    for name, stage in corpus_pipeline.STAGES[:4]:
        found = stage(spark, found, "")
        assert found.columns == docs.columns
        assert found.where("language <> 'kept' OR mix <> 'kept' OR _pass <> 'kept' OR removed_lines <> 'kept' OR served <> 'kept'").count() == 0, name
        ids = {r.doc_id for r in found.collect()}
        if name != "source mixing":  # the mix may take a document twice or not at all
            assert ids == {*range(90), 900}, name
