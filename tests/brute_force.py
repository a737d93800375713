"""Brute-force reference implementations for testing jobs that cannot be expressed in SQL."""

import csv
import io
import re
import zipfile
import zlib
from collections import Counter, defaultdict
from dataclasses import dataclass
from datetime import datetime
from itertools import combinations
from pathlib import Path

import pandas as pd
import pyarrow.parquet as pq

from tests.builders import POSTING_HEADER, SKILL_HEADER
from tests.comparison import query_cleaned_views

NULL_MARKERS = {"-999", "-999.0", "na", "NA", "N/A", "NULL", "nan", "NaN", "", None}
REQUIRED_HEADERS = {"Main": set(POSTING_HEADER[:20]), "Skill": set(SKILL_HEADER)}


def text(cell):
    return None if cell in NULL_MARKERS else cell


def parse_cell(cell, pattern, convert):
    return convert(cell) if text(cell) and re.fullmatch(pattern, cell) else None


def parse_job_id(record):
    return parse_cell(record["JobId"], "[0-9]{1,18}", int)


def strip_control_chars(name):
    return name and re.sub("[\t-\r]", "", name)


@dataclass
class Archive:
    """A delivered posting or skill archive, parsed in memory with the standard library."""

    path: str
    modified_at: datetime
    feed: str
    dataset: str
    ym: int | None
    status: str
    records: list[dict]

    def accepted(self, limit=None):
        """The first records, less those with surplus fields."""
        return [record for record in self.records[:limit] if None not in record]


def _parse_archive(content, dataset):
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            members = [archive.read(info) for info in archive.infolist()]
    except (OSError, zipfile.BadZipFile, zlib.error, EOFError):
        return "unreadable", []
    if len(members) != 1:
        return "member_count", []
    reader = csv.DictReader(
        io.StringIO(members[0].decode("latin-1"), newline=""), delimiter="\t"
    )
    if not REQUIRED_HEADERS[dataset] <= set(reader.fieldnames or []):
        return "missing_columns", []
    return "sound", list(reader)


def read_archives(folder):
    """Read all posting and skill archives from a folder's deliveries table, sorted by path."""
    archives = []
    deliveries = pq.read_table(Path(folder, "feed_archives.parquet"))
    for row in deliveries.sort_by("file_path").to_pylist():
        path = row["file_path"]
        if path_match := re.fullmatch(
            r"([^/]*)/(Main|Skill)/(.*/)?[^/]*\.zip[^/]*", path
        ):
            month_match = re.search(r"(\d{4})-(0[1-9]|1[0-2])", path)
            ym = month_match and int(month_match[1] + month_match[2])
            metadata = (path, row["modified_at"], path_match[1], path_match[2], ym)
            archives.append(
                Archive(*metadata, *_parse_archive(row["file_bytes"], path_match[2]))
            )
    return archives


def first_archives(archives, dataset):
    """Return the first archive in path order for each feed and month."""
    return {
        (a.feed, a.ym): a for a in reversed(archives) if a.dataset == dataset and a.ym
    }


def read_baskets(folder):
    """Return the sorted distinct skills of each posting."""
    sql = "SELECT list(skill ORDER BY skill) FROM basket_skills GROUP BY ym, posting_id"
    return [skills for (skills,) in query_cleaned_views(folder, sql)]


def count_basket_pairs(baskets):
    return Counter(pair for basket in baskets for pair in combinations(basket, 2))


def find_connected_components(nodes, edges):
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            smaller, larger = sorted((components[a], components[b]), key=len)
            larger |= smaller
            components.update(dict.fromkeys(smaller, larger))
    return components


def is_one_edit_apart(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    prefix_len = next(
        (i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b))
    )
    a, b = a[prefix_len:], b[prefix_len:]
    return a[1:] == b[1:] or a[1:] == b or a == b[1:]


def brute_force_frequent_itemsets(baskets, min_count):
    """Return support counts of at least ``min_count``, keyed by sorted tuples of 2+ items."""
    item_baskets = defaultdict(set)
    for basket_id, basket in enumerate(baskets):
        for item in basket:
            item_baskets[item].add(basket_id)
    item_baskets = {
        item: ids for item, ids in item_baskets.items() if len(ids) >= min_count
    }
    support_counts, itemsets = {}, {(item,): ids for item, ids in item_baskets.items()}
    while itemsets:
        itemsets = {
            (*items, item): shared_ids
            for items, ids in itemsets.items()
            for item in item_baskets
            if item > items[-1]
            and len(shared_ids := ids & item_baskets[item]) >= min_count
        }
        support_counts |= {items: len(ids) for items, ids in itemsets.items()}
    return support_counts


def build_employer_profiles(folder, level):
    """Count distinct postings per employer and cluster or family, for employers with 5 or more."""
    counts = query_cleaned_views(
        folder,
        f"""WITH matched AS (
                FROM ads JOIN skill_rows USING (ym, posting_id) WHERE {level} IS NOT NULL
            )
            SELECT employer_clean, size, {level}, count(DISTINCT posting_id)
            FROM matched JOIN (
                SELECT employer_clean, count(DISTINCT posting_id) AS size FROM matched GROUP BY ALL
            ) USING (employer_clean)
            WHERE size >= 5
            GROUP BY ALL""",
    )
    return pd.DataFrame(counts).pivot(index=[0, 1], columns=2, values=3).fillna(0)
