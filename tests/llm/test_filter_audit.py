import re
from itertools import permutations

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from syncsmith.llm.filter_audit import audit_filters, count_bits


@given(st.lists(st.integers(0, 2**32 - 1), max_size=200))
def test_bits_are_counted(words):
    assert count_bits(np.array(words, np.uint32)).tolist() == [sum(w >> k & 1 for w in words) for k in range(32)]


def plainly(docs, labels):
    """Apply the filters in every order, one after another."""
    texts, out = [(i, s or "", t or "") for i, s, t in docs], {}
    fails = []
    for i, _, text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails.append({
            "A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
            "D": bool(re.search("[#$%&*|]", text)), "E": i is not None and any(j is not None and j < i and text == t for j, _, t in texts),
        })
    marked = lambda k: {i for i, *label in labels if i is not None and label[k] == 1}
    good, toxic, shapley = marked(0), marked(1), {}
    for part in {s for _, s, _ in texts}:
        own = [k for k, (_, s, _) in enumerate(texts) if s == part]
        for order in map("".join, permutations("ABCDE")):
            left = own
            for step, f in enumerate(order, 1):
                gone = [k for k in left if fails[k][f]]
                left = [k for k in left if not fails[k][f]]
                shapley[part, f] = shapley.get((part, f), 0) + len(gone)
                out[part, order, step] = (
                    len(left), len(gone), sum(fails[k][f] for k in own) - len(gone), sum([g for g in fails[k] if fails[k][g]] == [f] for k in own),
                    sum(texts[k][0] in good for k in gone), sum(texts[k][0] in toxic for k in gone),
                )
    return {key: (*row, shapley[key[0], key[1][key[2] - 1]]) for key, row in out.items()}


def test_audit_matches_filters_applied_in_order(spark):
    """Made-up documents: copies, no text, no source, no id, repeated ids and labels, clashing columns."""
    parts = ["word", "Word", "x#", "CAPS", "a\x0bb", "ü\xa0z", "one two", "|"]
    texts = [None, "", " ", *(" ".join(f"{parts[k % 8]}{j % (3 + k % 70)}" for j in range(k * 7 % 90)) for k in range(80))]
    docs = [(k % 75 + 5, [None, "", "a", "b"][k % 4], t) for k, t in enumerate(texts)] + [(k + 200, "a", texts[k]) for k in range(20, 50)] + [(None, "b", texts[9]), (None, "b", "x")]
    labels = [(k * 2, k % 2, (k // 2) % 2) for k in range(120)] + [(12, 1, None), (None, 1, 1), (14, None, None)]
    frame = spark.createDataFrame([(*d, "x", 3) for d in docs], "doc_id long, source string, text string, word string, n int").repartition(3)
    marks = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    got = audit_filters(frame, marks)
    assert {tuple(r[:3]): tuple(r[3:]) for r in got.collect()} == plainly(docs, labels)
    assert got.count() == 3 * 600 and audit_filters(frame.limit(0), marks).collect() == []
