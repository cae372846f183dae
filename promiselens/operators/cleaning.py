"""Ledger ingestion, de-duplication, cleaning, data-quality flags and PII masking.

The ledger holds several exported versions of some orders. The survivor of an
order is its version with the highest ``ingest_seq``; it is chosen with one
shuffle on ``order_id`` and a sort inside its partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from promiselens.functions import attach_single_row, clean_date, digits_only, sha256_hex, title_case
from promiselens.settings import (
    DATE_COLUMNS,
    DEFAULT,
    DQ_FLAGS,
    NOT_APPLICABLE,
    NOT_YET_ATTEMPTED_STATUSES,
    Settings,
)

PII_COLUMNS = ("customer_name", "customer_phone", "customer_address")


# ---------------------------------------------------------------- ingestion


def ingest_raw_ledger(ledger: DataFrame) -> DataFrame:
    """Tag every raw ledger row with a ``reject_reason`` (null when accepted).

    A row is quarantined when its order_id is null ('missing_order_id') or its
    order_date is not a valid ``yyyy-MM-dd`` date after trimming
    ('bad_order_date'). Other dirty values are left for cleaning; repeated ids
    are not rejected here. Row count out equals row count in.
    """
    reason = (
        F.when(F.col("order_id").isNull(), F.lit("missing_order_id"))
        .when(clean_date("order_date").isNull(), F.lit("bad_order_date"))
    )
    return ledger.withColumn("reject_reason", reason)


def split_accepted(tagged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted rows without reject_reason, quarantined rows with it)."""
    accepted = tagged.where(F.col("reject_reason").isNull()).drop("reject_reason")
    quarantined = tagged.where(F.col("reject_reason").isNotNull())
    return accepted, quarantined


# ---------------------------------------------------------------- de-duplication


def latest_versions(ledger: DataFrame) -> DataFrame:
    """One row per order_id: the version with the highest ingest_seq, plus ``versions``, the ledger rows of the id.

    The ledger is shuffled and sorted once; columns that a query doesn't use are pruned from the scan.
    """
    order = Window.partitionBy("order_id")
    ranked = ledger.where(F.col("order_id").isNotNull()).select(
        "*", F.row_number().over(order.orderBy(F.desc("ingest_seq"))).alias("_rank"), F.count(F.lit(1)).over(order).alias("versions")
    )
    return ranked.where("_rank = 1").select("order_id", *(c for c in ledger.columns if c != "order_id"), "versions")


def duplicate_survivors(ledger: DataFrame) -> DataFrame:
    """Order ids with several ledger versions: surviving version and rows dropped."""
    latest = latest_versions(ledger)
    return latest.where(F.col("versions") > 1).select(
        "order_id",
        "versions",
        F.col("ingest_seq").alias("kept_ingest_seq"),
        F.trim("current_status").alias("kept_status"),
        (F.col("versions") - 1).alias("dropped"),
    )


# ---------------------------------------------------------------- amount outliers


def amount_fences(latest: DataFrame, settings: Settings = DEFAULT, approximate: bool = False) -> DataFrame:
    """One row: quartiles of package_amount, IQR fence and counts above it.

    Exact quartiles use ``percentile`` (linear interpolation); its buffer is a
    value -> count map, so it merges partial aggregates and stays small for
    integer amounts. ``approximate`` switches to ``percentile_approx`` with a
    relative rank error of 1e-4 for ledgers with very many distinct amounts.
    """
    amount = F.col("package_amount")
    if approximate:
        quartiles = F.percentile_approx(amount.cast("double"), F.array(F.lit(0.25), F.lit(0.75)), 10000)
    else:
        quartiles = F.percentile(amount, F.array(F.lit(0.25), F.lit(0.75)))
    q = latest.agg(quartiles.alias("q"), F.count(amount).alias("n")).select(
        F.col("q")[0].cast("double").alias("q1"),
        F.col("q")[1].cast("double").alias("q3"),
        "n",
    )
    q = q.withColumn("iqr", F.col("q3") - F.col("q1")).withColumn(
        "upper_fence", F.col("q3") + F.lit(settings.outlier_iqr_multiplier) * F.col("iqr")
    )
    counts = attach_single_row(latest, q.select("upper_fence")).agg(
        F.count(F.when(amount > F.col("upper_fence"), 1)).alias("n_high_value"),
        F.count(F.when(amount > settings.entry_error_amount, 1)).alias("n_entry_error"),
    )
    return attach_single_row(q, counts).select(
        "q1", "q3", "iqr", "upper_fence", "n_high_value", "n_entry_error", "n"
    )


def _upper_fence(latest: DataFrame, settings: Settings) -> DataFrame:
    q = latest.agg(F.percentile(F.col("package_amount"), F.array(F.lit(0.25), F.lit(0.75))).alias("q"))
    return q.select(
        (F.col("q")[1] + F.lit(settings.outlier_iqr_multiplier) * (F.col("q")[1] - F.col("q")[0]))
        .cast("double")
        .alias("_upper_fence")
    )


# ---------------------------------------------------------------- masking


def masked_pii(df: DataFrame) -> list:
    """Masked name, phone and address columns plus the stable shipment uid."""
    name = F.trim("customer_name")
    phone = F.col("customer_phone")
    return [
        F.upper(F.substring(sha256_hex(F.col("order_id")), 1, 10)).alias("shipment_uid"),
        F.when(name.isNull() | (name == ""), F.lit("N/A"))
        .otherwise(F.concat(F.substring(name, 1, 1), F.lit("*** C***")))
        .alias("customer_name_masked"),
        F.when(phone.isNull() | (F.length(phone) < 4), F.lit("XXXXXXXXXX"))
        .otherwise(F.concat(F.lit("XXXXXX"), F.substring(phone, -4, 4)))
        .alias("customer_phone_masked"),
        F.concat(F.lit("[REDACTED - "), F.coalesce(F.col("customer_city"), F.lit("")), F.lit("]")).alias(
            "customer_address_masked"
        ),
    ]


def pii_mask(latest: DataFrame) -> DataFrame:
    """order_id with masked name, phone, address and shipment uid (no raw PII)."""
    return latest.select("order_id", *masked_pii(latest))


# ---------------------------------------------------------------- cleaning


def clean_latest(latest: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Clean de-duplicated shipments: parse dates, normalise text, flag, mask PII.

    Output keeps every non-PII column plus ``shipment_uid``, the three masked
    columns, ``dq_flags`` (';'-joined in fixed rule order, '' when none) and the
    provenance literal ``data_confidence_core``.
    """
    # A scalar subquery: the quartiles are only computed for queries that use ``dq_flags``.
    fence = _upper_fence(latest, settings).scalar()
    parsed = {c: clean_date(c) for c in DATE_COLUMNS}
    pin = F.trim("customer_pincode")
    pin_ok = digits_only("customer_pincode", 6)
    amount = F.col("package_amount")
    wh = F.col("warehouse_pincode")
    rules = (
        (F.col("versions") > 1, DQ_FLAGS[0]),
        (parsed["pickup_date"] < parsed["order_date"], DQ_FLAGS[1]),
        (parsed["delivery_date"] < parsed["pickup_date"], DQ_FLAGS[2]),
        (~pin_ok, DQ_FLAGS[3]),
        (amount > fence, DQ_FLAGS[4]),
        (amount > settings.entry_error_amount, DQ_FLAGS[5]),
        (
            parsed["first_attempt_date"].isNull()
            & F.col("current_status").isin(*NOT_YET_ATTEMPTED_STATUSES),
            DQ_FLAGS[6],
        ),
    )
    keep = [c for c in latest.columns if c not in PII_COLUMNS and c not in DATE_COLUMNS]
    replaced = {
        "customer_pincode": F.when(pin_ok, pin),
        "warehouse_pincode": F.when(F.length(wh) < 6, F.lpad(wh, 6, "0")).otherwise(wh),
        "ndr_reason": F.coalesce(F.col("ndr_reason"), F.lit(NOT_APPLICABLE)),
        "current_status": F.trim("current_status"),
        "payment_mode": title_case(F.trim("payment_mode")),
    }
    cols = [replaced.get(c, F.col(c)).alias(c) for c in keep]
    cols += [parsed[c].alias(c) for c in DATE_COLUMNS]
    cols += masked_pii(latest)
    cols += [F.concat_ws(";", *(F.when(met, F.lit(flag)) for met, flag in rules)).alias("dq_flags"), F.lit("ACTUAL").alias("data_confidence_core")]
    return latest.select(*cols)


def clean_and_count(latest: DataFrame, settings: Settings = DEFAULT) -> tuple[DataFrame, Observation]:
    """The cleaned shipments, and counts that are taken while they are written.

    The counts are those of ``dq_flag_counts``, but ledger rows without an order id aren't among ``rows_in``.
    """
    unparsed = {f"{c}_unparsed": F.col(c).isNotNull() & clean_date(c).isNull() for c in DATE_COLUMNS}
    counts = Observation()
    rows_in, rows_out = F.coalesce(F.sum("versions"), F.lit(0)), F.count(F.lit(1))
    cleaned = clean_latest(latest.withColumns(unparsed), settings).observe(
        counts,
        rows_in.alias("rows_in"),
        rows_out.alias("rows_out"),
        (rows_in - rows_out).alias("duplicates_removed"),
        *(F.count_if(F.array_contains(F.split("dq_flags", ";"), flag)).alias(flag) for flag in DQ_FLAGS),
        *(F.count_if(F.col(c)).alias(c) for c in unparsed),
    )
    return cleaned.drop(*unparsed), counts


# ---------------------------------------------------------------- data-quality reports


def dq_flag_counts(ledger: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Cleaning metadata as (measure, value) rows, every measure present.

    rows_in / rows_out / duplicates_removed, one count per dq flag and one
    count of unparsable (non-null) text per date column.
    """
    survivors = latest_versions(ledger)
    rows = attach_single_row(
        survivors.agg(
            F.count(F.lit(1)).alias("rows_out"),
            *[F.count(F.when(F.col(c).isNotNull() & clean_date(c).isNull(), 1)).alias(f"{c}_unparsed") for c in DATE_COLUMNS],
        ),
        ledger.agg(F.count(F.lit(1)).alias("rows_in")),
    ).withColumn("duplicates_removed", F.col("rows_in") - F.col("rows_out"))
    flags = clean_latest(survivors, settings).agg(
        *[F.count(F.when(F.array_contains(F.split("dq_flags", ";"), f), 1)).alias(f) for f in DQ_FLAGS]
    )
    wide = attach_single_row(rows, flags)
    measures = ["rows_in", "rows_out", "duplicates_removed", *DQ_FLAGS, *[f"{c}_unparsed" for c in DATE_COLUMNS]]
    return wide.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(m).alias("measure"), F.coalesce(F.col(m), F.lit(0)).cast("bigint").alias("value"))
                    for m in measures
                ]
            )
        ).alias("m")
    ).select("m.measure", "m.value")


def pincode_validation(latest: DataFrame) -> DataFrame:
    """De-duplicated shipments whose customer pincode is not six ASCII digits."""
    pin = F.trim("customer_pincode")
    problem = (
        F.when(pin.isNull() | (pin == ""), F.lit("missing"))
        .when(F.lower(pin) == F.lower(F.trim("customer_city")), F.lit("city_name"))
        .otherwise(F.lit("malformed"))
    )
    return latest.where(~digits_only("customer_pincode", 6)).select(
        "order_id",
        F.col("customer_pincode").alias("raw_pincode"),
        "customer_city",
        problem.alias("problem"),
    )


def date_order_violations(clean: DataFrame) -> DataFrame:
    """Cleaned shipments whose event dates run backwards (pickup < order, delivery < pickup)."""
    p_o = F.coalesce(F.col("pickup_date") < F.col("order_date"), F.lit(False))
    d_p = F.coalesce(F.col("delivery_date") < F.col("pickup_date"), F.lit(False))
    violation = (
        F.when(p_o & d_p, F.lit("both"))
        .when(p_o, F.lit("pickup_before_order"))
        .otherwise(F.lit("delivery_before_pickup"))
    )
    gap = F.when(p_o, F.datediff("pickup_date", "order_date")).otherwise(F.datediff("delivery_date", "pickup_date"))
    return clean.where(p_o | d_p).select(
        "order_id", "order_date", "pickup_date", "delivery_date", violation.alias("violation"), gap.alias("gap_days")
    )
