"""Small made-up corpora for the corpus tests, odd rows included."""

import random

WORDS = ("amber basin cedar delta ember fjord grove haven inlet jetty knoll lagoon meadow nook oasis prairie quarry ridge "
         "shoal tundra upland valley wharf yonder zenith").split()


def sentence(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) for _ in range(n))


def documents(spark, texts, ids=None, **more):
    """A documents table with an extra column whose name clashes with results."""
    rows = [(ids[i] if ids else i, t, "en", f"src{i % 3}", "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, score string")
