"""Customer data sets: profiles as they were at any time, accounts of one person, vectors of similar users, and an export
without personal data."""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from pipekit.operators.dedup import keep_top
from pipekit.operators.graph import connected_components
from pipekit.operators.joins import broadcast_if_small
from pipekit.operators.low_rank import embed_rows
from pipekit.plans.storage import csv_export_parse
from pipekit.session import checkpointed, read_table, work_dir
from pipekit.sources.files import write_parquet

log = logging.getLogger(__name__)

PROFILE_FIELDS = ["full_name", "email", "country_code", "tier"]
UNKNOWN = "UNKNOWN"


def profile_history(profiles: DataFrame, changes: DataFrame) -> DataFrame:
    """Versions of every user's profile with the period each was valid: ``valid_from`` up to, not including, ``valid_to``.

    A profile row holds from ``updated_at``, a change from ``changed_at``; changes without user or time are ignored. Of
    states that begin at the same time a change wins over the profile row, then the greatest batch_id and change_id.
    A state equal to the one before it is no version of its own. The last version of a user has no ``valid_to``.
    """
    given = profiles.select("user_id", *PROFILE_FIELDS, F.col("updated_at").alias("valid_from"),
                            F.lit(None).cast("int").alias("batch_id"), F.lit(None).cast("long").alias("change_id"))
    changed = (changes.where("user_id is not null and changed_at is not null")
               .select("user_id", *PROFILE_FIELDS, F.col("changed_at").alias("valid_from"), "batch_id", "change_id"))
    states = keep_top(given.unionByName(changed), ["user_id", "valid_from"],
                      [F.desc_nulls_last("batch_id"), F.desc_nulls_last("change_id"), *(F.asc_nulls_last(c) for c in PROFILE_FIELDS)])
    in_time = Window.partitionBy("user_id").orderBy("valid_from")
    fields = F.struct(*PROFILE_FIELDS)
    versions = states.withColumn("repeats", fields.eqNullSafe(F.lag(fields).over(in_time))).where("not repeats")
    until = F.lead("valid_from").over(in_time)
    return versions.select("user_id", *PROFILE_FIELDS, "valid_from", until.alias("valid_to"), until.isNull().alias("is_current"))


def write_profile_history(profiles: DataFrame, changes: DataFrame, path: str, quarantine_path: str) -> None:
    """Write the history, and the changes that lack a user or a time to the quarantine."""
    write_parquet(changes.where("user_id is null or changed_at is null"), quarantine_path)
    write_parquet(profile_history(profiles, changes), path)


def identity_groups(accounts: DataFrame) -> DataFrame:
    """Person behind every account: accounts that share an e-mail address, directly or through others, are one.

    ``accounts`` has a row (user_id, email) for every address an account ever gave. Returns ``user_id``, ``person_id`` (the
    smallest user_id of the person), ``accounts`` and ``emails`` (how many of each the person has). Addresses are compared
    trimmed and in lower case; null and empty ones connect nothing.
    """
    email = F.lower(F.regexp_replace("email", r"^\s+|\s+$", ""))
    held = (accounts.where("user_id <> ''").select("user_id", F.when(email != "", email).alias("email")).distinct()
            .transform(checkpointed))
    # every account is linked to the first one that holds its address, so a shared address gives no pairs
    firsts = held.where("email is not null").groupBy("email").agg(F.min("user_id").alias("first"))
    groups = connected_components(held.join(firsts, "email").select("user_id", "first"), "user_id", "first").toDF("user_id", "linked")
    persons = (held.select("user_id").distinct().join(groups, "user_id", "left")
               .select("user_id", F.coalesce("linked", "user_id").alias("person_id")).transform(checkpointed))
    emails = (firsts.join(persons, F.col("first") == F.col("user_id")).groupBy("person_id").agg(F.count("*").alias("emails")))
    sizes = persons.groupBy("person_id").agg(F.count("*").alias("accounts")).join(emails, "person_id", "left")
    return (persons.join(broadcast_if_small(sizes), "person_id")
            .select("user_id", "person_id", "accounts", F.coalesce("emails", F.lit(0)).alias("emails")))


def _with_holders(rows: DataFrame, traits: list[str]) -> DataFrame:
    """``rows`` with ``holders``, the number of rows that have the same ``traits`` (nulls are equal)."""
    sizes = rows.groupBy(*(F.col(c).alias(f"of_{c}") for c in traits)).agg(F.count("*").alias("holders"))
    same = reduce(lambda a, b: a & b, (F.col(c).eqNullSafe(F.col(f"of_{c}")) for c in traits))
    return rows.join(broadcast_if_small(sizes), same).drop(*(f"of_{c}" for c in traits))


def anonymise_users(profiles: DataFrame, countries: DataFrame, k: int, salt: str) -> DataFrame:
    """Users without personal data, such that at least ``k`` share every combination of traits.

    Users whose country, tier and year of sign-up are held by ``k`` users stay as they are. Of the others, those who
    share sales region, tier and year with ``k`` of the others lose their country. The rest have ``withheld`` set.
    ``user_key`` is a salted hash of the user_id.
    """
    regions = broadcast_if_small(countries.select(F.col("country_code").alias("known_code"), "sales_region"))
    code = F.upper(F.trim("country_code"))
    users = (profiles.join(regions, code == F.col("known_code"), "left")
             .select(F.sha2(F.concat(F.lit(salt), "user_id").cast("binary"), 256).alias("user_key"),
                     F.coalesce("known_code", F.lit(UNKNOWN)).alias("country_code"),
                     F.coalesce("sales_region", F.lit(UNKNOWN)).alias("sales_region"), "tier",
                     F.year(F.to_utc_timestamp("signup_ts", F.current_timezone())).alias("signup_year"), "is_active"))
    exact = _with_holders(users, ["country_code", "tier", "signup_year"]).withColumn("whole", F.col("holders") >= k).drop("holders")
    rest = _with_holders(exact.where("not whole"), ["sales_region", "tier", "signup_year"])
    columns = ["user_key", "country_code", "sales_region", "tier", "signup_year", "is_active"]
    return exact.where("whole").select(*columns, F.lit(False).alias("withheld")).unionByName(
        rest.withColumn("country_code", F.lit(None).cast("string")).select(*columns, (F.col("holders") < k).alias("withheld")))


def export_anonymised_users(profiles: DataFrame, countries: DataFrame, path: str, k: int = 10, salt: str = "export-1") -> int:
    """Write the export and return how many users were withheld from it."""
    counted = Observation("withheld users")
    users = anonymise_users(profiles, countries, k, salt).observe(counted, F.count_if("withheld").alias("withheld"))
    write_parquet(users.where("not withheld").drop("withheld"), path)
    withheld = counted.get["withheld"]
    log.info("%d users withheld from %s", withheld, path)
    return withheld


def page_embeddings(events: DataFrame) -> DataFrame:
    """A vector of 8 numbers per user, such that users who spend their events on the same pages have similar vectors.

    The dot product of two vectors stands for that of the users' shares of events per page. Events without user or page
    are left out.
    """
    cells = (events.select(F.col("user_id").alias("row"), F.col("properties")["page"].alias("column")).dropna()
             .groupBy("row", "column").agg(F.count("*").alias("n")))
    return embed_rows(cells).withColumnRenamed("row", "user_id")


# ---------------------------------------------------------------- entry points over a table folder

def profile_history_job(spark: SparkSession, root: str) -> DataFrame:
    base = work_dir(spark, "profile_history")
    write_profile_history(read_table(spark, root, "user_profiles"), read_table(spark, root, "profile_updates"),
                          f"{base}/history", f"{base}/quarantine")
    return spark.read.parquet(f"{base}/history")


def customer_identity_groups_job(spark: SparkSession, root: str) -> DataFrame:
    exports = csv_export_parse(spark, root).where("malformed_reason is null")
    sources = [read_table(spark, root, "user_profiles"), read_table(spark, root, "profile_updates"), exports]
    return identity_groups(reduce(DataFrame.unionByName, (s.select("user_id", "email") for s in sources)))


def anonymised_user_export_job(spark: SparkSession, root: str) -> DataFrame:
    path = work_dir(spark, "anonymised_users")
    export_anonymised_users(read_table(spark, root, "user_profiles"), read_table(spark, root, "countries"), path)
    return spark.read.parquet(path)


def customer_embeddings_job(spark: SparkSession, root: str) -> DataFrame:
    path = work_dir(spark, "customer_embeddings")
    write_parquet(page_embeddings(read_table(spark, root, "user_events")), path)
    return spark.read.parquet(path)
