"""The collector source over landed answers reached by file:// URLs."""

from __future__ import annotations

import json
import os

from urbanpulse.operators.readings import explode_capability, normalize_segments
from urbanpulse.sources.collector import read_collector


def test_reads_every_answer_one_partition_per_url(spark, scratch):
    # Made-up collector answers for the test.
    answers = [
        {"resources": [{"uuid": "r1", "capabilities": {"edge_monitoring": [
            {"origin": {"lat": " -23.1 ", "lon": "-45.9"}, "destination": {"lat": "-23.2", "lon": "-45.8"},
             "avg_speed": 12.5, "ref_hour": 7.0, "date": "2024-03-05"}]}},
            {"uuid": "r2", "capabilities": {"edge_monitoring": []}}]},
        {"resources": [{"uuid": "r3", "capabilities": None}]},
        {"resources": []},
    ]
    urls = []
    for i, a in enumerate(answers):
        path = os.path.join(scratch, f"answer-{i}.json")
        with open(path, "w") as fh:
            json.dump(a, fh)
        urls.append("file://" + path)
    resources = read_collector(spark, urls, "edge_monitoring")
    assert resources.rdd.getNumPartitions() == 3
    assert sorted(r.uuid for r in resources.collect()) == ["r1", "r2", "r3"]
    readings = normalize_segments(explode_capability(resources, "edge_monitoring")).collect()
    assert [(r.uuid, r.origin_lat, r.avg_speed, r.day) for r in readings] == [("r1", -23.1, 12.5, 5)]


def test_landed_envelopes_several_per_file(spark, scratch):
    from urbanpulse.sources.resources import read_resources

    # Made-up landed collector answers, two per file.
    lines = [{"resources": [{"uuid": "a", "capabilities": {"edge_monitoring": [{"avg_speed": 1.0}]}}]},
             {"resources": [{"uuid": "b", "capabilities": {"edge_monitoring": []}},
                            {"uuid": "c", "capabilities": None}]},
             {"resources": []}]
    for i in range(2):
        with open(os.path.join(scratch, f"part-{i}.json"), "w") as fh:
            for env in lines[i::2]:
                fh.write(json.dumps(env) + "\n")
    got = sorted(r.uuid for r in read_resources(spark, scratch).collect())
    assert got == ["a", "b", "c"]


def test_unknown_capability_reads_back_typed(spark, scratch):
    from urbanpulse.sources.collector import fetch_resources

    # Made-up answers for a capability that has no declared schema.
    readings = [{"noise": 61.5, "at": {"lat": -23.1}}, {"noise": 58, "peaks": [1, 2]}]
    for i, resources in enumerate([[{"uuid": "n1", "capabilities": {"noise_level": readings}}], []]):
        with open(os.path.join(scratch, f"{i}.json"), "w") as fh:
            json.dump({"resources": resources}, fh)
    found = fetch_resources(spark, [f"file://{scratch}/{i}.json" for i in (0, 1)])
    assert found.schema["capabilities"].dataType.simpleString() == \
        "struct<noise_level:array<struct<at:struct<lat:double>,noise:double,peaks:array<bigint>>>>"
    assert [(r.uuid, [x.noise for x in r.capabilities.noise_level]) for r in found.collect()] == [("n1", [61.5, 58.0])]
    assert fetch_resources(spark, [f"file://{scratch}/1.json"]).count() == 0


def test_inferred_numbers_stay_numbers_beside_nan(spark, scratch):
    import math

    from urbanpulse.sources.documents import read_documents

    with open(os.path.join(scratch, "docs.json"), "w") as fh:
        for doc in [{"t": 1, "code": "7", "name": "NaN", "it's": 1.5}, {"t": "NaN", "code": "NaN", "name": "x"}, {"t": 2.5, "it's": "Infinity"}, {"t": None, "mixed": 1}, {"mixed": "a"}]:
            fh.write(json.dumps(doc) + "\n")
    docs = read_documents(spark, scratch)
    assert dict(docs.dtypes) == {"t": "double", "code": "string", "name": "string", "it's": "double", "mixed": "string"}
    values = [r.t for r in docs.collect()]
    assert values[0] == 1.0 and math.isnan(values[1]) and values[3] is None
