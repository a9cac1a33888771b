"""The filter audit against counts over the whole table.  All texts are made up for the tests."""

import itertools
import random
import re
import uuid

from kpistar.llm import filter_audit
from kpistar.session import output_dir

DOCUMENTS = "doc_id long, text string, source string, mask int"


def _failed(doc_id, text, first):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return "".join(name for name, fails in (
        ("A", len(words) < 50), ("B", 100 * len(set(words)) < 65 * len(words)),
        ("C", 100 * len(re.findall("[A-Z]", text)) > 5 * len(text)), ("D", re.search(r"[#$%&*|]", text)),
        ("E", doc_id is not None and doc_id > first[text])) if fails)


def _plain_audit(documents, good, toxic):
    texts = [(d, t or "", s or "") for d, t, s, _ in documents]
    first = {}
    for d, t, _ in texts:
        first[t] = min(x for x in (d, first.get(t), 1 << 60) if x is not None)
    rows = [(s, _failed(d, t, first), d in good, d in toxic) for d, t, s in texts]
    out = []
    for part in {x[0] for x in rows}:
        own = [x[1:] for x in rows if x[0] == part]
        steps = [(order, k, set(order[:k]), f) for order in itertools.permutations("ABCDE") for k, f in enumerate(order)]
        removed = {(o, k): [x for x in own if f in x[0] and not before & set(x[0])] for o, k, before, f in steps}
        total = {f: sum(len(removed[o, k]) for o, k, _, g in steps if g == f) for f in "ABCDE"}
        out += [(part, "".join(o), k + 1, sum(not (before | {f}) & set(x[0]) for x in own), len(removed[o, k]),
                 sum(f in x[0] and bool(before & set(x[0])) for x in own), sum(x[0] == f for x in own),
                 sum(x[1] for x in removed[o, k]), sum(x[2] for x in removed[o, k]), total[f]) for o, k, before, f in steps]
    return sorted(out)


def _texts():
    r = random.Random(8)
    words = [" ".join("%x" % r.randrange(1 << 20) for _ in range(n)) for n in (3, 49, 50, 60, 60)]
    return [None, "", " \t\n", *words, words[3] + " #", "A" + words[4], "WORD " * 60, "é\x0b" * 70, "same words here " * 20, "x" * 100_000]


def _write(spark, rows, folder):
    spark.createDataFrame(rows, DOCUMENTS).coalesce(1).write.mode("append").parquet(folder)


def test_counts_follow_smaller_ids_that_arrive_later(spark):
    r = random.Random(9)
    documents = [(r.randrange(1000), r.choice(_texts()), r.choice(["a", "b", "", None]), 3) for _ in range(300)]
    documents += [documents[0], (documents[1][0], documents[1][1], "another", 3), (None, "", "a", 3), (None, "only once", "a", 3)]
    documents.sort(key=lambda x: -(x[0] or 0))  # the smallest ids come last
    labels = [(i, r.choice([0, 1, None]), r.choice([0, 1, None])) for i in range(0, 1000, 2)] * 2
    good, toxic = ({x[0] for x in labels if x[k] == 1} for k in (1, 2))
    labels = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    folder = output_dir(spark, "test", uuid.uuid4().hex)
    for k in range(0, 200, 50):
        _write(spark, documents[k:k + 50], f"{folder}/documents")

    def audit():
        counters = filter_audit.count_failures(spark, f"{folder}/documents", labels, f"{folder}/state", batches=3)
        return sorted(map(tuple, filter_audit.compare_orders(counters).collect()))

    assert audit() == _plain_audit(documents[:200], good, toxic)
    _write(spark, documents[200:], f"{folder}/documents")
    assert audit() == _plain_audit(documents, good, toxic)
    assert audit() == _plain_audit(documents, good, toxic)  # nothing new, nothing counted again


def test_no_documents_give_no_rows(spark):
    folder = output_dir(spark, "test", uuid.uuid4().hex)
    _write(spark, [], f"{folder}/documents")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    counters = filter_audit.count_failures(spark, f"{folder}/documents", labels, f"{folder}/state")
    assert filter_audit.compare_orders(counters).collect() == []
