"""Restartable and streaming jobs.

Every job here keeps its state as versioned table folders plus an append-only
ledger.  A unit of work (a dump shard, a micro-batch) first writes its output to
a fresh folder, then appends one ledger row naming it; readers only trust folders
named in the ledger.  A stop at any moment therefore leaves no partial output
visible, and a restart skips the units the ledger already holds, so no row is
lost or repeated.  Structured Streaming's own checkpoint (under the run folder)
tracks which input files were consumed.

The jobs over a folder of tables keep their state in a folder that belongs to their
input files: a job that was stopped goes on when it is called again, in any session,
and starts anew once its input has changed.  Run each of them once at a time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lifeline.operators import extract as X
from lifeline.operators import index as I
from lifeline.operators import meet as M
from lifeline.plans import jobs
from lifeline.session import is_folder, lasting_dir, path_exists, stored
from lifeline.sources import dump as D
from lifeline.sources import person_files as PF

LEDGER_SCHEMA = "unit string, path string"
#: Units that are neither a shard nor a micro-batch; shards are named by the data, so these start with a line break.
_PERSONS, _RESOLVED = "\npersons", "\nresolved"


# ---------------------------------------------------------------------------- ledger

def ledger_rows(spark: SparkSession, state_dir: str) -> dict[str, str]:
    """Finished units and their output folders (unit -> path)."""
    log = f"{state_dir}/_ledger"
    if not path_exists(spark, log):
        return {}
    return {r["unit"]: r["path"] for r in spark.read.parquet(log).collect()}


def record_unit(spark: SparkSession, state_dir: str, unit: str, path: str) -> None:
    spark.createDataFrame([(unit, path)], LEDGER_SCHEMA).coalesce(1).write.mode("append") \
        .parquet(f"{state_dir}/_ledger")


def _attempt(state_dir: str, kind: str, unit: str) -> str:
    safe = "".join(ch if ch.isalnum() or ch in "-_." else "_" for ch in unit)
    return f"{state_dir}/{kind}/{safe}-{uuid.uuid4().hex[:8]}"


def _latest_state(spark: SparkSession, state_dir: str, prefix: str) -> str | None:
    """Output folder of the highest-numbered finished micro-batch with this prefix."""
    units = [u for u in ledger_rows(spark, state_dir) if u.startswith(prefix)]
    if not units:
        return None
    best = max(units, key=lambda u: int(u[len(prefix):]))
    return ledger_rows(spark, state_dir)[best]


def _state_of(spark: SparkSession, tables_dir: str, job: str, *tables: str) -> str:
    """Where a job over these tables keeps its state."""
    return lasting_dir(spark, job, *[f"{tables_dir.rstrip('/')}/{t}.parquet" for t in tables])


# ---------------------------------------------------------------------------- resumable extraction

def resumable_extraction(spark: SparkSession, flat: DataFrame, entries: list[str], state_dir: str,
                         stop_after: int | None = None) -> DataFrame | None:
    """Extract shard by shard; restartable.  Returns the persons once all shards are done.

    Each shard's pages are reduced to their latest revision within the shard (with
    the admitted flag, so a newer failing revision can still remove a person) and
    written as one unit.  The final merge keeps, per page, the latest revision over
    all shards.  ``stop_after`` processes at most that many shards in this call.
    """
    shards = sorted(r["shard"] for r in flat.select("shard").distinct().collect())
    done = ledger_rows(spark, state_dir)
    processed = 0
    for shard in shards:
        if shard in done:
            continue
        if stop_after is not None and processed >= stop_after:
            return None
        out = _attempt(state_dir, "shards", shard)
        X.latest_records(X.candidate_records(flat.where(F.col("shard") == shard), entries)).write.parquet(out)
        record_unit(spark, state_dir, shard, out)
        processed += 1
    done = ledger_rows(spark, state_dir)
    merged_unit = f"{_PERSONS} of {len(shards)} shards"
    if merged_unit in done:
        return spark.read.parquet(done[merged_unit])
    paths = [done[s] for s in shards]
    merged = X.latest_records(spark.read.parquet(*paths).select("page_id", "rev_timestamp", "rev_id", "admitted",
                                                                "person"))
    out = _attempt(state_dir, "persons", "final")
    X.persons_from_latest(merged).write.parquet(out)
    record_unit(spark, state_dir, merged_unit, out)
    return spark.read.parquet(out)


def resume_extraction(spark, tables_dir):
    """Whole extraction shard by shard; called again after a stop, it skips the shards already finished."""
    flat = D.flatten_pages(jobs.pages(spark, tables_dir), extra=("shard",))
    state = _state_of(spark, tables_dir, "resume", "dump_pages", "infobox_types")
    return resumable_extraction(spark, flat, jobs.allow_list(spark, tables_dir), state)


# ---------------------------------------------------------------------------- streams

def _stream_table(spark: SparkSession, source: str, schema, max_files: int | None = None) -> DataFrame:
    """A file stream over a folder; ``folder::name`` streams only the table of that name, a file or a folder of files."""
    folder, _, name = source.partition("::")
    reader = spark.readStream.schema(schema)
    if name and is_folder(spark, f"{folder}/{name}"):
        folder = f"{folder}/{name}"
    elif name:
        reader = reader.option("pathGlobFilter", name)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def _log_changes(spark: SparkSession, state_dir: str):
    """A foreachBatch function appending each micro-batch's changed keys to the change log."""
    def append(batch: DataFrame, batch_id: int) -> None:
        unit = f"batch-{batch_id}"
        if unit in ledger_rows(spark, state_dir):
            return
        out = _attempt(state_dir, "changes", unit)
        batch.withColumn("unit", F.lit(unit)).write.parquet(out)
        record_unit(spark, state_dir, unit, out)
    return append


def _run_update(stream: DataFrame, fn, checkpoint: str) -> None:
    q = stream.writeStream.outputMode("update").foreachBatch(fn).option("checkpointLocation", checkpoint) \
        .trigger(availableNow=True).start()
    q.awaitTermination()


def _log_paths(spark: SparkSession, state_dir: str) -> list[str]:
    """The latest snapshot (if any) and the micro-batches recorded after it."""
    rows = ledger_rows(spark, state_dir)
    snaps = [int(u.split("-")[1]) for u in rows if u.startswith("snapshot-")]
    last = max(snaps) if snaps else -1
    paths = [rows[f"snapshot-{last}"]] if snaps else []
    return paths + [p for u, p in rows.items() if u.startswith("batch-") and int(u.split("-")[1]) > last]


def change_log(spark: SparkSession, state_dir: str) -> DataFrame | None:
    paths = _log_paths(spark, state_dir)
    return spark.read.parquet(*paths) if paths else None


def compact(spark: SparkSession, state_dir: str, current: DataFrame, postings: DataFrame | None = None) -> None:
    """Write the current table as a snapshot covering every recorded micro-batch.

    Later reads start from the snapshot, so the change log read stays as small as the
    table plus recent changes.  Older folders stay as they are; nothing is deleted.
    """
    rows = ledger_rows(spark, state_dir)
    batches = [int(u.split("-")[1]) for u in rows if u.startswith("batch-")]
    if len(_log_paths(spark, state_dir)) < 2 or not batches:
        return
    unit = f"snapshot-{max(batches)}"
    out = _attempt(state_dir, "snapshots", unit)
    current.write.parquet(out)
    if postings is not None:
        postings.write.parquet(f"{out}-postings")
    record_unit(spark, state_dir, unit, out)


def stream_extract(spark: SparkSession, source: str, entries: list[str], state_dir: str,
                   max_files: int | None = None) -> DataFrame:
    """Keep the latest revision per page across arrivals; persons are the admitted ones.

    Extraction runs per revision as it arrives; the newest revision per page
    (greatest timestamp, then rev_id) is kept in Structured Streaming's state, and
    each micro-batch appends only the pages whose newest revision changed to a change
    log.  So an old revision arriving late never replaces a newer one, a newer
    failing revision removes the person, and a micro-batch costs what it carries,
    not what the table holds.  The persons table is the latest entry per page.
    """
    stream = _stream_table(spark, source, D.PAGE_SCHEMA, max_files)
    latest = X.latest_records(X.candidate_records(D.flatten_pages(stream), entries))
    _run_update(latest, _log_changes(spark, state_dir), f"{state_dir}/_checkpoint")
    log = change_log(spark, state_dir)
    if log is None:
        return spark.createDataFrame([], "id bigint, title string, names array<string>, birth_date date, "
                                         "death_date date, birth_place string, death_place string")
    current = stored(X.latest_records(log.select("page_id", "rev_timestamp", "rev_id", "admitted", "person")),
                     "pages-snapshot")
    compact(spark, state_dir, current)
    return X.persons_from_latest(current)


def stream_extract_persons(spark, tables_dir):
    """Persons kept current from a stream of page revisions in any arrival order."""
    src = f"{tables_dir.rstrip('/')}::dump_pages.parquet"
    return stream_extract(spark, src, jobs.allow_list(spark, tables_dir),
                          _state_of(spark, tables_dir, "stream-extract", "dump_pages", "infobox_types"))


def stream_upserts(spark: SparkSession, source: str, state_dir: str, with_index: bool = False,
                   max_files: int | None = None) -> str:
    """Apply person-file lines as they arrive; returns the state folder.

    Rejected lines go to a quarantine table through an exactly-once file sink.  Person
    lines feed a streaming aggregation that keeps, per id, the latest line (by batch,
    written_at, file_name, line_no), so the arrival order of files never matters;
    each micro-batch appends the ids whose record it touched to a change log, with
    their postings when ``with_index`` is set.
    """
    lines = _stream_table(spark, source, PF.LINE_SCHEMA, max_files)
    classified = PF.classify_person_lines(lines)
    rq = PF.line_rejects(classified).writeStream.format("parquet").option("path", f"{state_dir}/quarantine") \
        .option("checkpointLocation", f"{state_dir}/_quarantine_checkpoint").outputMode("append") \
        .trigger(availableNow=True).start()
    rq.awaitTermination()

    persons = I.upsert_persons(PF.person_rows(_stream_table(spark, source, PF.LINE_SCHEMA, max_files)
                                              .transform(PF.classify_person_lines)))
    log_changes = _log_changes(spark, state_dir)

    def append(batch: DataFrame, batch_id: int) -> None:
        unit = f"batch-{batch_id}"
        if unit in ledger_rows(spark, state_dir):
            return
        out = _attempt(state_dir, "changes", unit)
        batch.withColumn("unit", F.lit(unit)).write.parquet(out)
        if with_index:
            saved = spark.read.parquet(out)
            I.postings(saved).withColumn("unit", F.lit(unit)).write.parquet(f"{out}-postings")
        record_unit(spark, state_dir, unit, out)

    _run_update(persons, append if with_index else log_changes, f"{state_dir}/_checkpoint")
    if change_log(spark, state_dir) is not None:
        current = stored(current_persons(spark, state_dir), "persons-snapshot")
        posts = None
        if with_index:
            keep = current.select("id", "unit")
            posts = spark.read.parquet(*[p + "-postings" for p in _log_paths(spark, state_dir)]).join(
                keep, ["id", "unit"], "left_semi")
        compact(spark, state_dir, current, posts)
    return state_dir


def current_persons(spark: SparkSession, state_dir: str) -> DataFrame:
    """The persons table: per id, the latest record in the change log."""
    log = change_log(spark, state_dir)
    cols = I.PERSON_COLUMNS + I.ORDER_COLUMNS
    best = log.groupBy("id").agg(F.max_by(F.struct(*cols, "unit"), F.struct(*I.ORDER_COLUMNS)).alias("r"))
    return best.select(*[F.col(f"r.{c}").alias(c) for c in cols + ["unit"]])


def current_postings(spark: SparkSession, state_dir: str) -> DataFrame:
    """Postings of each id's current record only; older versions are left out."""
    posts = spark.read.parquet(*[p + "-postings" for p in _log_paths(spark, state_dir)])
    current = current_persons(spark, state_dir).select("id", "unit")
    return posts.join(current, ["id", "unit"], "left_semi").drop("unit")


def quarantined(spark: SparkSession, state_dir: str) -> DataFrame:
    return spark.read.parquet(f"{state_dir}/quarantine")


def stream_person_upserts(spark, tables_dir):
    """Persons kept current from person files streaming in, in any order."""
    src = f"{tables_dir.rstrip('/')}::person_files.parquet"
    state = stream_upserts(spark, src, _state_of(spark, tables_dir, "stream-upserts", "person_files"))
    return current_persons(spark, state).select(*I.PERSON_COLUMNS, "batch")


def stream_index_refresh(spark, tables_dir):
    """Postings kept current while person files stream in; statistics follow from them."""
    src = f"{tables_dir.rstrip('/')}::person_files.parquet"
    state = stream_upserts(spark, src, _state_of(spark, tables_dir, "stream-index", "person_files"), with_index=True)
    posts = stored(current_postings(spark, state), "stream-postings")
    out = _attempt(state, "statistics", "run")
    I.term_stats(posts).write.parquet(f"{out}/term_stats")
    I.field_stats(posts).write.parquet(f"{out}/field_stats")
    return posts.select("field", "term", "id", "tf", "positions", "field_len")


def answer_requests(spark: SparkSession, source: str, resolved: DataFrame, out_dir: str,
                    max_files: int | None = None) -> DataFrame:
    """Answer each distinct request once, appending answers to a Parquet table.

    Resubmissions are dropped by de-duplicating on pair_id in streaming state.  No
    watermark is used: a watermark would also drop genuine requests that arrive out of
    order by more than its delay, and every request must be answered; the state holds
    one key per request (a RocksDB state store keeps it on disk).  The file sink and
    the checkpoint make the appended answers exactly-once across restarts.
    """
    schema = "pair_id bigint, query_a bigint, query_b bigint, session_id bigint, asked_at timestamp, " \
             "received_at timestamp"
    requests = _stream_table(spark, source, schema, max_files)
    judged = M.verdicts(M.pair_people(requests, resolved)).select(
        "pair_id", "asked_at", "a_id", "b_id", "verdict", "likelihood")
    q = judged.writeStream.format("parquet").option("path", f"{out_dir}/answers") \
        .option("checkpointLocation", f"{out_dir}/_checkpoint").outputMode("append") \
        .trigger(availableNow=True).start()
    q.awaitTermination()
    return spark.read.parquet(f"{out_dir}/answers")


def stream_meet_requests(spark, tables_dir):
    """Meeting requests answered as they stream in, each exactly once."""
    out = _state_of(spark, tables_dir, "stream-requests", "meet_pairs", "query_clauses", "person_files")
    people = ledger_rows(spark, out).get(_RESOLVED)
    if people is None:
        people = _attempt(out, "resolved", "people")
        jobs.resolve_person(spark, tables_dir).write.parquet(people)
        record_unit(spark, out, _RESOLVED, people)
    src = f"{tables_dir.rstrip('/')}::meet_pairs.parquet"
    return answer_requests(spark, src, spark.read.parquet(people), out)


def hourly_windows(spark: SparkSession, source: str, out_dir: str, lateness_hours: int = 6,
                   max_files: int | None = None) -> DataFrame:
    """Requests per hour of asking, admitting arrivals up to ``lateness_hours`` after the hour.

    A request is late when it arrives more than the allowed lateness after its
    window's end; late requests go to a side table.  Lateness is decided per request
    from its own received_at, so the counts do not depend on the order or batching in
    which requests reach the stream (a watermark would).  Counted requests are aggregated
    per (window, session) in streaming state; the per-window totals are taken from
    that state's complete output in each micro-batch.
    """
    schema = "pair_id bigint, query_a bigint, query_b bigint, session_id bigint, asked_at timestamp, " \
             "received_at timestamp"

    def stream():
        r = _stream_table(spark, source, schema, max_files).dropDuplicates(["pair_id"])
        # Hours start on the UTC hour whatever the session time zone.
        start = F.timestamp_seconds(F.floor(F.unix_seconds("asked_at") / 3600) * 3600)
        r = r.withColumn("window_start", start).withColumn("window_end", start + F.expr("INTERVAL 1 HOUR"))
        late = F.col("received_at") > F.col("window_end") + F.expr(f"INTERVAL {int(lateness_hours)} HOURS")
        return r.withColumn("late", late)

    lq = stream().where("late").drop("late").writeStream.format("parquet") \
        .option("path", f"{out_dir}/late").option("checkpointLocation", f"{out_dir}/_late_checkpoint") \
        .outputMode("append").trigger(availableNow=True).start()
    lq.awaitTermination()

    counted = stream().where(~F.col("late")).groupBy("window_start", "window_end", "session_id") \
        .agg(F.count("*").alias("n"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        unit = f"batch-{batch_id}"
        if unit in ledger_rows(spark, out_dir):
            return
        out = _attempt(out_dir, "windows", unit)
        batch.groupBy("window_start", "window_end").agg(
            F.sum("n").cast("bigint").alias("requests"), F.count("*").alias("sessions")).write.parquet(out)
        record_unit(spark, out_dir, unit, out)

    cq = counted.writeStream.outputMode("complete").foreachBatch(publish) \
        .option("checkpointLocation", f"{out_dir}/_count_checkpoint").trigger(availableNow=True).start()
    cq.awaitTermination()
    latest = _latest_state(spark, out_dir, "batch-")
    if latest is None:
        return spark.createDataFrame([], "window_start timestamp, window_end timestamp, requests bigint, "
                                         "sessions bigint")
    return spark.read.parquet(latest)


def request_windows(spark, tables_dir):
    """Requests per hour of asking, late arrivals set aside."""
    return hourly_windows(spark, f"{tables_dir.rstrip('/')}::meet_pairs.parquet",
                          _state_of(spark, tables_dir, "windows", "meet_pairs"))


__all__ = [
    "resume_extraction", "stream_extract_persons", "stream_person_upserts", "stream_index_refresh",
    "stream_meet_requests", "request_windows",
]
