"""Single-key questions agree with the whole-table answers they come from."""

from __future__ import annotations

from pyspark.sql import functions as F

from pagewatch.operators import lookups
from pagewatch.plans import batch, common


def test_single_lookups_match_whole_tables(spark, small_dir):
    pages = common.pages_table(spark, small_dir)
    users = common.users_table(spark, small_dir)
    counts = dict(lookups.domain_page_counts(pages).collect())
    domain = max(counts, key=counts.get)
    assert lookups.page_count_for_domain(pages, domain).first()["number_of_pages"] == counts[domain]
    assert lookups.page_count_for_domain(pages, domain.upper() + " ").count() == 0
    page = pages.orderBy("id", "domain").first()
    one = lookups.page_by_id(pages, page["id"], page["domain"]).first()
    assert (one["url"], one["title"], one["namespace"]) == (page["url"], page["title"], page["namespace"])
    best = batch.page_by_id_job(spark, small_dir).where(F.col("id") == page["id"]).first()
    assert tuple(lookups.page_by_id(pages, page["id"]).first()) == tuple(best)
    assert lookups.page_by_id(pages, -1).count() == 0
    lists = {r["id"]: r["page_ids"] for r in lookups.user_page_lists(users).collect()}
    uid = max(lists, key=lambda k: len(lists[k]))
    assert lookups.pages_by_user(users, uid).first()["page_ids"] == lists[uid]
