"""Groups of linked accounts, against a plain search."""

import random
from collections import Counter, defaultdict

from kinora.plans.inputs import well_formed_logs
from kinora.plans.linked_reviewers import linked_reviewers
from kinora.sources import feeds
from tests.conftest import tables


def plain_groups(logs, reviews):
    customers, contacts, accounts = defaultdict(set), defaultdict(set), defaultdict(set)
    for r in reviews:
        if r.id_review is not None and r.cid is not None:
            customers[r.id_review].add(r.cid)
    for log in logs:
        if log.ip is not None and log.phone_number is not None:
            for cid in customers.get(log.id_review, ()):
                contacts[cid].add((log.ip, log.phone_number))
                accounts[log.ip, log.phone_number].add(cid)
    group = {}
    for cid in sorted(contacts):
        waiting = [cid] if cid not in group else []
        while waiting:
            one = waiting.pop()
            if one not in group:
                group[one] = cid
                waiting += [other for contact in contacts[one] for other in accounts[contact]]
    sizes = Counter(group.values())
    return sorted((cid, least, sizes[least]) for cid, least in group.items())


def check(logs, reviews):
    expected = plain_groups(logs.collect(), reviews.collect())
    assert sorted(tuple(r) for r in linked_reviewers(logs, reviews).collect()) == expected
    return expected


def test_groups_equal_a_plain_search(spark, data_dir):
    for scale in ("odd", "sf0.01"):
        folder = tables(data_dir, scale)
        assert check(well_formed_logs(spark, folder), feeds.read_review_rows(spark, folder))
    rng = random.Random(8)
    # A long chain, an address that many accounts share, and random links; all made up for this test.
    used = [(f"{i:03}", str(j), "1") for i in range(60) for j in (i, i + 1)] + [(f"h{i}", "hot", "1") for i in range(300)]
    used += [(f"r{rng.randrange(80)}", f"a{rng.randrange(60)}", rng.choice(["1", "2", None])) for _ in range(120)]
    logs = spark.createDataFrame([(str(i), ip, phone) for i, (_, ip, phone) in enumerate(used)], "id_review STRING, ip STRING, phone_number STRING")
    reviews = spark.createDataFrame([(str(i), cid) for i, (cid, _, _) in enumerate(used)], "id_review STRING, cid STRING")
    found = check(logs, reviews)
    assert ("059", "000", 60) in found and ("h7", "h0", 300) in found
