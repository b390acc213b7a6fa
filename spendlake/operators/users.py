"""User attribute history and account linking, which the first-seen user dimension omits."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlake.operators.components import connected_components
from spendlake.operators.keyed import last_per_key, lookup_join
from spendlake.operators.ordered import BlockWindow, Lead, Lag, RunningSum
from spendlake.operators.star import select_user_columns
from spendlake.schemas import USER_ATTRIBUTES
from spendlake.sources.scratch import materialize

MIN_PHONE_DIGITS = 7


def user_history(loadable: DataFrame) -> DataFrame:
    """Build a type 2 slowly changing dimension (SCD2) of user attributes.

    Rows are ordered by ``transaction_date`` rather than arrival to handle late-arriving data.
    """
    window = BlockWindow(key=["user_id"], order=["valid_from", "arrival_seq"])
    user_rows = window.split(
        select_user_columns(loadable, "transaction_date AS valid_from", "arrival_seq")
    )
    attributes = F.struct(*USER_ATTRIBUTES)
    with_previous = window.apply(user_rows, before=Lag(attributes))
    changes = with_previous.filter(~attributes.eqNullSafe(F.col("before"))).drop(
        "before"
    )
    versions = window.apply(
        materialize(changes, "user-changes"),
        version_no=RunningSum(F.lit(1)),
        valid_to=Lead(F.col("valid_from")),
    )
    return versions.selectExpr(
        "user_id",
        "int(version_no) AS version_no",
        *USER_ATTRIBUTES,
        "valid_from",
        "valid_to",
        "valid_to IS NULL AS is_current",
    )


def get_latest_user_details(loadable: DataFrame) -> DataFrame:
    """Return each user's latest attributes and ``as_of`` date, breaking ties by latest arrival."""
    user_rows = select_user_columns(
        loadable, "transaction_date AS as_of", "arrival_seq"
    )
    return last_per_key(user_rows, ["user_id"], ["as_of", "arrival_seq"]).drop(
        "arrival_seq"
    )


def link_user_accounts(loadable: DataFrame) -> DataFrame:
    """Group users into connected components by shared email addresses and phone numbers.

    ``group_id`` is the group's lowest ``user_id``. Users sharing a contact are linked to the
    lowest id among them rather than pairwise, so the edge count stays linear even when millions
    share one contact.
    """
    user_details = (
        loadable.filter("user_id != ''").select("user_id", "email", "phone").distinct()
    )
    user_details = materialize(user_details, "contacts")

    # Emails always contain an @ and normalized phone numbers never do, so they cannot collide.
    email = F.lower(F.trim("email"))
    phone_digits = F.regexp_replace("phone", "[^0-9]", "")
    match_keys = F.array(
        F.when(~email.startswith("@") & ~email.endswith("@"), email),
        F.when(F.length(phone_digits) >= MIN_PHONE_DIGITS, phone_digits),
    )
    contacts = user_details.select(
        "user_id", F.explode(match_keys).alias("contact")
    ).dropna()
    shared_contacts = (
        contacts.groupBy("contact")
        .agg(F.expr("min(user_id) AS lowest"), F.expr("max(user_id) AS highest"))
        .filter("lowest < highest")
    )
    edges = lookup_join(contacts, shared_contacts, ["contact"]).select(
        "user_id", "lowest"
    )
    members = connected_components(edges).toDF("user_id", "group_id")

    group_sizes = members.groupBy("group_id").agg(F.expr("count(*) AS group_size"))
    groups = lookup_join(members, group_sizes, ["group_id"])
    return (
        user_details.select("user_id")
        .distinct()
        .join(groups, "user_id", "left")
        .selectExpr(
            "user_id",
            "coalesce(group_id, user_id) AS group_id",
            "coalesce(group_size, 1) AS group_size",
        )
    )
