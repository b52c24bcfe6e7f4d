"""URL block lists as they stood when each page was fetched."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

#: Copies of each list entry, over which the captures of a frequent host are spread.
SALTS = 16


def validity_intervals(changes: DataFrame) -> DataFrame:
    """``list_name, entry, valid_from, valid_to`` from dated changes of lists.

    ``changes(list_name, entry, changed_at, listed)`` says when an entry was put on a list or taken
    off it. An entry holds from its listing to before its next change; ``valid_to`` is null while it
    still holds. Of changes at one time the listing counts. Rows without an entry or time are left out.
    Upper and lower case are the same, and entries come out in lower case.
    """
    known = changes.where("entry is not null and changed_at is not null").withColumn("entry", F.lower("entry"))
    rows = known.groupBy("list_name", "entry", "changed_at").agg(
        F.max(F.coalesce("listed", F.lit(False))).alias("listed"))
    later = Window.partitionBy("list_name", "entry").orderBy("changed_at")
    return rows.withColumn("valid_to", F.lead("changed_at").over(later)).where("listed").select(
        "list_name", "entry", F.col("changed_at").alias("valid_from"), "valid_to")


def covering_entries(url: str | Column) -> Column:
    """All entries that cover a URL: its host, each parent domain, and each of these with a folder.

    ``http://a.b.org/x/y.html`` is covered by ``a.b.org``, ``b.org``, ``org``, ``a.b.org/x/``,
    ``b.org/x/`` and ``org/x/``.
    """
    url = F.lower(url)
    host = F.regexp_extract(url, r"^[a-z][a-z0-9+.-]*://(?:[^/?#]*@)?([^/:?#]+)", 1)
    folder = F.regexp_extract(url, r"^[a-z][a-z0-9+.-]*://[^/?#]*/([^?#]*/)", 1)
    labels, folders = F.split(host, r"\."), F.split(folder, "/")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    paths = F.transform(F.sequence(F.lit(1), F.size(folders)), lambda i: F.when(
        i == 1, "").otherwise(F.concat(F.lit("/"), F.array_join(F.slice(folders, F.lit(1), i - 1), "/"), F.lit("/"))))
    return F.when(host != "", F.array_distinct(F.flatten(F.transform(domains, lambda d: F.transform(paths, lambda p: F.concat(d, p))))))


def judge_captures(captures: DataFrame, changes: DataFrame) -> DataFrame:
    """Add ``lists`` and ``blocked`` to each row of ``captures(url, fetched_at)``.

    ``lists`` names, in order, the lists with an entry that covered the URL at that time. A capture
    without a URL or time is on no list. All rows and other columns stay; columns with the names
    ``lists`` and ``blocked`` are replaced.
    """
    captures = captures.drop("lists", "blocked")
    keys = captures.select("url", "fetched_at").where("url is not null and fetched_at is not null").distinct().select(
        "url", "fetched_at", F.explode(covering_entries("url")).alias("entry"),
        F.pmod(F.xxhash64("url", "fetched_at"), F.lit(SALTS)).alias("salt"))
    entries = validity_intervals(changes).withColumn("salt", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SALTS - 1).cast("long"))))
    active = keys.join(entries, ["entry", "salt"]).where("fetched_at >= valid_from and (valid_to is null or fetched_at < valid_to)")
    found = active.groupBy("url", "fetched_at").agg(F.array_sort(F.collect_set("list_name")).alias("lists"))
    return captures.join(found, ["url", "fetched_at"], "left").select(
        *captures.columns, F.coalesce("lists", F.array().cast("array<string>")).alias("lists"), F.col("lists").isNotNull().alias("blocked"))
