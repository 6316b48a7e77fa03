"""Brute-force namesake groups: all linked pairs, then union-find in plain Python."""

from __future__ import annotations

from starmart.plans.warehouse import WAREHOUSE_CTES_SQL

LINKED_PAIRS_SQL = WAREHOUSE_CTES_SQL + """,
located AS (SELECT DISTINCT f.customer_id, g.city, g.state FROM fact f JOIN dim_geo g ON g.geo_id = f.geo_id
            WHERE f.customer_id IS NOT NULL),
named AS (SELECT l.*, c.customer_name FROM located l JOIN dim_customer c ON c.customer_id = l.customer_id
          WHERE c.customer_name IS NOT NULL)
SELECT DISTINCT a.customer_id, b.customer_id FROM named a JOIN named b
  ON a.customer_name = b.customer_name AND a.city = b.city AND a.state = b.state AND a.customer_id < b.customer_id"""


def groups_from_pairs(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = {}
    for x in list(parent):
        members.setdefault(find(x), []).append(x)
    rows = []
    for ids in members.values():
        if len(ids) >= 2:
            root = min(ids)
            rows += [(i, root, len(ids)) for i in ids]
    return rows
