import random

import pytest

from syncsmith.operators.search import find_strings
from syncsmith.plans import exposure

from oracle import assert_matches


def test_audit_matches_a_plain_search(spark, sf):
    assert_matches(exposure.secret_exposure_audit(spark, sf), exposure.SECRET_EXPOSURE_AUDIT_SQL, sf)


@pytest.mark.parametrize("shortest", [1, 3, 8, 9, 20])
def test_strings_are_found_wherever_they_stand(spark, shortest):
    """Made-up texts and strings of few letters, which overlap and repeat."""
    draw = random.Random(shortest)
    word = lambda n: "".join(draw.choice("abü") for _ in range(n))
    strings = [word(shortest + draw.randrange(9)) for _ in range(30)] + [None, ""]
    texts = [(k, word(draw.randrange(40)) + (draw.choice(strings) or "") + word(draw.randrange(9))) for k in range(300)] + [(300, None), (301, ""), (5, strings[0]), (None, strings[1])]
    df = spark.createDataFrame(texts, "id int, text string").repartition(3)
    found = find_strings(df, spark.createDataFrame([(s,) for s in strings], "string string"))
    assert sorted(map(tuple, found.collect()), key=str) == sorted({(k, s) for k, t in texts for s in strings if s and t and s in t}, key=str)
    assert find_strings(df, spark.createDataFrame([("",)], "string string")).collect() == []
