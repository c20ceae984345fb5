"""Order-dependent settlement of debits and credits across accounts.

Requests are decided one at a time in a global order (``seq``): a refused
debit spends nothing, and money credited by an accepted request can fund a
later debit of another account.  A plain running sum is wrong after the first
refusal, so each account's events are folded in order.

Accounts that pass money on to each other are decided together: their events
form one stream in ``seq`` order, in which an accepted debit is credited to the
other account at once.  So a chain of dependent transfers, however long, takes
one pass.  Very large groups of such accounts are taken apart, and what passes
between streams is resolved by iterating to a fixed point:

1. guess the accepted set (initially the requests that cannot be refused);
2. per stream, fold in ``seq`` order the opening balances, the debits, and the
   credits that come from other streams by requests accepted in the current
   guess (a credit is seen only by strictly later requests);
3. the accepted set this yields is the next guess; stop when it no longer
   changes.

A decision depends only on earlier decisions, so the fixed point is unique and
equals serial execution, however the accounts are dealt to streams.  Each round
is one shuffle of the events by stream, materialized to the shared checkpoint
folder.  Each partition's events reach Python as Arrow batches sorted by
(stream, seq), so only the balances and per-day totals of one stream's accounts
are held in memory, and there is no per-account call overhead.
"""

import decimal
import logging
import sys
from functools import reduce
from itertools import count
from typing import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.hierarchy import connected
from tessera.operators.sizing import materialize

# The fold runs in Python workers; shipping this module's functions by value
# means workers need only pyarrow and the standard library, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

OPENING, DEBIT, CREDIT, PASSED_ON = 0, 1, 2, 3  # passed on: a credit by a debit of the same stream

# Accounts with more events than this between them are not decided in one stream.
TOGETHER_MAX_EVENTS = 500_000

log = logging.getLogger(__name__)

# Columns of the event stream folded per account (name, type).
EVENT_FIELDS = (
    ("account_id", "bigint"), ("kind", "int"), ("seq", "bigint"), ("amount", "decimal(18,2)"),
    ("need", "decimal(38,10)"), ("pre_reason", "string"), ("post_reason", "string"), ("day", "date"),
    ("kzt", "decimal(38,8)"), ("day_opening", "decimal(38,2)"), ("day_limit", "decimal(18,2)"),
    ("check_limit", "boolean"), ("balance", "decimal(18,2)"), ("stream", "bigint"),
)
DECISION_COLUMNS = "account_id bigint, seq bigint, result string, balance_after decimal(38,2), day_total decimal(38,8)"

_DECISION_TYPE = pa.schema([("account_id", pa.int64()), ("seq", pa.int64()), ("result", pa.string()),
                            ("balance_after", pa.decimal128(38, 2)), ("day_total", pa.decimal128(38, 8))])


class Rules:
    """How a debit is judged.

    ``null_balance_refuses``: a NULL balance refuses every debit (else it
    passes the funds test and stays NULL).  Reason labels name the refusal.
    """

    def __init__(self, funds_reason: str = "A004", limit_reason: str = "A005", success: str = "SUCCESS",
                 null_balance_refuses: bool = False):
        self.funds_reason = funds_reason
        self.limit_reason = limit_reason
        self.success = success
        self.null_balance_refuses = null_balance_refuses


def _folder(rules: Rules):
    """Partition function: fold the events of every stream in the partition.

    Rows arrive hash-partitioned by stream and sorted by (stream, seq, kind), as
    Arrow batches; the state is reset where the stream changes, and the closing
    balances of its accounts are emitted there.
    """
    cents = decimal.Decimal("0.01")
    eighth = decimal.Decimal("0.00000001")

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ctx = decimal.Context(prec=60)
        stream = last_seq = accepted = None
        balances: dict = {}
        day_spent: dict = {}
        out = ([], [], [], [], [])

        def emit(acct, seq, result, bal, day_total):
            out[0].append(acct)
            out[1].append(seq)
            out[2].append(result)
            out[3].append(None if bal is None else bal.quantize(cents))
            out[4].append(None if day_total is None else decimal.Decimal(day_total).quantize(eighth))

        for batch in batches:
            cols = batch.to_pydict()
            for i in range(batch.num_rows):
                if cols["stream"][i] != stream:
                    for closed, left in balances.items():
                        emit(closed, None, None, left, None)
                    stream, last_seq, accepted, balances, day_spent = cols["stream"][i], None, None, {}, {}
                acct = cols["account_id"][i]
                kind = cols["kind"][i]
                seq = cols["seq"][i]
                if kind == OPENING:
                    balances[acct] = cols["balance"][i]
                    continue
                if last_seq is not None and seq < last_seq:
                    raise RuntimeError("settlement events are not in seq order")
                last_seq = seq
                amount = cols["amount"][i]
                balance = balances.setdefault(acct, None)
                if kind != DEBIT:
                    if balance is not None and amount is not None and (kind == CREDIT or accepted == seq):
                        balances[acct] = ctx.add(balance, amount)
                    continue
                result = cols["pre_reason"][i]
                if result is None:
                    need = cols["need"][i]
                    if balance is None:
                        if rules.null_balance_refuses:
                            result = rules.funds_reason
                    elif need is not None and balance < need:
                        result = rules.funds_reason
                if result is None:
                    result = cols["post_reason"][i]
                day = (acct, cols["day"][i])
                kzt = cols["kzt"][i]
                day_total = ctx.add(cols["day_opening"][i] or 0, day_spent.get(day, 0))
                if result is None and cols["check_limit"][i] and cols["day_limit"][i] is not None:
                    if ctx.add(day_total, kzt or 0) > cols["day_limit"][i]:
                        result = rules.limit_reason
                if result is None:
                    result, accepted = rules.success, seq
                    if balance is not None and amount is not None:
                        balances[acct] = ctx.subtract(balance, amount)
                    if kzt is not None:
                        day_spent[day] = ctx.add(day_spent.get(day, 0), kzt)
                emit(acct, seq, result, balances[acct], day_total)
            if len(out[0]) >= 8192:
                yield _decisions(*out)
                out = ([], [], [], [], [])
        for closed, left in balances.items():
            emit(closed, None, None, left, None)
        yield _decisions(*out)

    return fold


def _decisions(accounts, seqs, results, balances, day_totals) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(accounts, pa.int64()), pa.array(seqs, pa.int64()),
         pa.array(results, pa.string()), pa.array(balances, pa.decimal128(38, 2)),
         pa.array(day_totals, pa.decimal128(38, 8))],
        schema=_DECISION_TYPE)


def _events(*parts: tuple[DataFrame, int]) -> DataFrame:
    def shape(df: DataFrame, kind: int) -> DataFrame:
        present = set(df.columns)
        cols = []
        for name, typ in EVENT_FIELDS:
            if name == "kind":
                cols.append(F.lit(kind).alias("kind"))
            elif name in present:
                cols.append(F.col(name).cast(typ).alias(name))
            else:
                cols.append(F.lit(None).cast(typ).alias(name))
        return df.select(*cols)

    return reduce(DataFrame.unionByName, [shape(df, kind) for df, kind in parts])


def fold_once(openings: DataFrame, debits: DataFrame, passed_on: DataFrame, credits: DataFrame, rules: Rules) -> DataFrame:
    """One ordered pass per stream over openings, debits, the credits that these
    give to accounts of the same stream, and given credits from other streams.

    Returns decision rows (account_id, seq, result, balance_after) for every
    debit and one closing row per account with ``seq`` NULL.
    """
    events = _events((openings, OPENING), (debits, DEBIT), (passed_on, PASSED_ON), (credits, CREDIT))
    ordered = (events.repartition("stream")
               .sortWithinPartitions("stream", F.col("seq").asc_nulls_first(), "kind"))
    return ordered.mapInArrow(_folder(rules), DECISION_COLUMNS)


def _streams(openings: DataFrame, debits: DataFrame, credits: DataFrame) -> DataFrame:
    """``account_id`` and ``stream``: accounts with a payment between them share one,
    directly or through others, unless they have too many events for one task."""
    payments = credits.join(debits.select("seq", F.col("account_id").alias("_payer")), "seq")
    groups = connected(payments.groupBy(F.col("_payer").alias("a"), F.col("account_id").alias("b")).count().select("a", "b"))
    events = debits.select("account_id").unionByName(credits.select("account_id")).groupBy(F.col("account_id").alias("node")).count()
    small = groups.join(events, "node").groupBy("group").agg(F.sum("count").alias("_events")).where(
        F.col("_events") <= TOGETHER_MAX_EVENTS).select("group")
    together = groups.join(small, "group").select(F.col("node").alias("account_id"), "group")
    return openings.select("account_id").join(together, "account_id", "left").select(
        "account_id", F.coalesce("group", "account_id").alias("stream"))


def complete_debits(debits: DataFrame) -> DataFrame:
    """``debits`` with every column that a decision reads; a debit needs its amount."""
    for name, typ in EVENT_FIELDS:
        if name not in debits.columns and name not in ("kind", "balance", "stream"):
            debits = debits.withColumn(name, F.lit(None).cast(typ))
    return debits.withColumn("need", F.coalesce(F.col("need"), F.col("amount")))


def safe_accounts(openings: DataFrame, debits: DataFrame, rules: Rules) -> DataFrame:
    """Accounts whose debits cannot be refused for funds or the daily limit.

    An account is safe when its opening balance covers the sum of all its
    candidate debits (or is NULL and a NULL balance passes), and on each day
    the largest ledger opening plus all that day's KZT amounts stays within
    the smallest limit its checked debits carry.  Credits only add money and
    refusals only remove amounts, so every decision of a safe account is
    known without folding: its stateless outcome, else success.  Accounts
    without debits are safe.  Both tests are aggregations, so a very busy
    account costs no more than any other.
    """
    per_account = debits.groupBy("account_id").agg(F.sum("need").alias("_need"))
    per_day = debits.groupBy("account_id", "day").agg(
        F.max(F.when(F.col("check_limit") & F.col("day_limit").isNotNull(), F.col("day_opening"))).alias("_open"),
        F.min(F.when(F.col("check_limit") & F.col("day_limit").isNotNull(), F.col("day_limit"))).alias("_limit"),
        F.sum(F.coalesce(F.col("kzt"), F.lit(0))).alias("_kzt"))
    limit_risk = per_day.where(F.col("_limit").isNotNull()
                               & (F.coalesce(F.col("_open"), F.lit(0)) + F.col("_kzt") > F.col("_limit"))).select(
        "account_id").distinct()
    o = openings.join(per_account, "account_id", "left")
    if rules.null_balance_refuses:
        funds_ok = F.col("_need").isNull() | (F.col("balance").isNotNull() & (F.col("balance") >= F.col("_need")))
    else:
        funds_ok = F.col("_need").isNull() | F.col("balance").isNull() | (F.col("balance") >= F.col("_need"))
    return o.where(funds_ok).select("account_id").join(limit_risk, "account_id", "left_anti")


def settle(openings: DataFrame, debits: DataFrame, credit_of, rules: Rules, fast_path: bool = True) -> DataFrame:
    """Iterate ``fold_once`` until the accepted set is stable.

    ``openings``: (account_id, balance) of every account.
    ``debits``: event columns per debit request (at least account_id, seq,
    amount; optional need, pre_reason, post_reason, day, kzt, day_opening,
    day_limit, check_limit).
    ``credit_of``: function from a set of request seqs to the credit rows
    (account_id, seq, amount) those requests produce when accepted.

    With ``fast_path`` the accounts that cannot refuse (``safe_accounts``)
    are decided without folding and get their closing balance by
    aggregation; their decision rows carry no balance or day total.  After the
    first pass only the streams whose incoming credits changed are folded
    again; every other one has the same inputs and so the same result.
    Every round decides at least the earliest request still open, so the rounds
    end.  Returns the materialized decisions of the fixed point.
    """
    debits = materialize(complete_debits(debits))
    fixed = safe = None
    all_openings, all_debits = openings, debits
    if fast_path:
        safe = materialize(safe_accounts(openings, debits, rules))
        safe_debits = debits.join(safe, "account_id", "left_semi")
        fixed = materialize(safe_debits.select(
            "account_id", "seq", F.coalesce("pre_reason", "post_reason", F.lit(rules.success)).alias("result"),
            "amount"))
        openings = openings.join(safe, "account_id", "left_anti")
        debits = debits.join(safe, "account_id", "left_anti")

    # what accepted requests would credit to accounts that have to be folded
    openings = openings.where(F.col("account_id").isNotNull())
    credits = credit_of(all_debits.select("seq")).join(openings.select("account_id"), "account_id", "left_semi")
    credits = materialize(credits.select("account_id", "seq", "amount"))
    streams = materialize(_streams(openings, debits, credits))
    openings, debits = openings.join(streams, "account_id"), materialize(debits.join(streams, "account_id"))
    payers = debits.select("seq", F.col("stream").alias("_from"))
    credits = materialize(credits.join(streams, "account_id").join(payers, "seq", "left"))
    inside = F.coalesce(F.col("_from") == F.col("stream"), F.lit(False))
    passed_on, incoming = credits.where(inside).drop("_from"), credits.where(~inside).drop("_from")

    guess = debits.select("seq").limit(0)
    if fixed is not None:
        guess = guess.unionByName(fixed.where(F.col("result") == rules.success).select("seq"))
    decisions = fold_once(openings, debits, passed_on, incoming.join(guess, "seq", "left_semi"), rules)
    if fixed is not None:
        decisions = decisions.unionByName(fixed.select(
            "account_id", "seq", "result", F.lit(None).cast("decimal(38,2)").alias("balance_after"),
            F.lit(None).cast("decimal(38,8)").alias("day_total")))
    decisions = materialize(decisions)
    for round_no in count(1):
        # a filter of materialized decisions: cheap to recompute where it is used
        now = decisions.where(F.col("result") == rules.success).select("seq")
        # requests whose acceptance differs from the guess, both ways (joins by column name)
        moved = now.join(guess, "seq", "left_anti").unionByName(guess.join(now, "seq", "left_anti"))
        targets = materialize(incoming.join(moved, "seq", "left_semi").select("stream").distinct())
        stable = targets.isEmpty()
        log.info("settlement round %d: %s", round_no, "stable" if stable else "refolding changed streams")
        if stable:
            break
        guess = now
        part = fold_once(*[df.join(targets, "stream", "left_semi") for df in (openings, debits, passed_on)],
                         incoming.join(guess, "seq", "left_semi").join(targets, "stream", "left_semi"), rules)
        refolded = openings.join(targets, "stream", "left_semi").select("account_id")
        decisions = materialize(decisions.join(refolded, "account_id", "left_anti").unionByName(part))
    if fixed is None:
        return decisions
    # closing balances of the safe accounts: opening - accepted debits + final credits
    accepted = decisions.where(F.col("result") == rules.success).select("seq")
    spent = fixed.where(F.col("result") == rules.success).groupBy("account_id").agg(F.sum("amount").alias("_d"))
    received = (credit_of(accepted).join(safe, "account_id", "left_semi").groupBy("account_id")
                .agg(F.sum("amount").alias("_c")))
    closing = (all_openings.join(safe, "account_id", "left_semi").join(spent, "account_id", "left")
               .join(received, "account_id", "left").select(
                   "account_id", F.lit(None).cast("bigint").alias("seq"), F.lit(None).cast("string").alias("result"),
                   (F.col("balance") - F.coalesce(F.col("_d"), F.lit(0)) + F.coalesce(F.col("_c"), F.lit(0)))
                   .cast("decimal(38,2)").alias("balance_after"),
                   F.lit(None).cast("decimal(38,8)").alias("day_total")))
    return materialize(decisions.unionByName(closing))
