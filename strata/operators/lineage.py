"""Lineage events (run START/RUNNING/COMPLETE/FAIL/ABORT with input and output datasets).

Runs are summarised with grouped aggregates; the dataset graph is walked with a
breadth-first fixpoint of joins, one Spark job per hop, whose frontier is
checkpointed so that the plan does not grow with the graph's depth.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

END_TYPES = ("COMPLETE", "FAIL", "ABORT")


def _run_bounds(events: DataFrame) -> DataFrame:
    et = F.col("event_type")
    start = F.when(et == "START", F.struct("event_time", "job_namespace", "job_name"))
    end = F.when(et.isin(*END_TYPES), F.struct("event_time", "event_type"))
    return events.groupBy("run_id").agg(F.min(start).alias("_start"), F.min(end).alias("_end"))


def run_durations(events: DataFrame) -> DataFrame:
    """Every run with a START and an end event: first START, first end, state and duration.

    Ties between end events at the same instant go to the smallest type.
    """
    b = _run_bounds(events).where(F.col("_start").isNotNull() & F.col("_end").isNotNull())
    return b.select(
        "run_id", F.col("_start.job_namespace").alias("job_namespace"),
        F.col("_start.job_name").alias("job_name"),
        F.col("_start.event_time").alias("started_at"), F.col("_end.event_time").alias("ended_at"),
        F.col("_end.event_type").alias("state"),
        ((F.unix_micros("_end.event_time") - F.unix_micros("_start.event_time")) / 1e6)
        .alias("duration_seconds"))


def job_outcomes(events: DataFrame) -> DataFrame:
    """Per job: runs completed, failed, aborted or unfinished, and the failure rate."""
    b = _run_bounds(events).where(F.col("_start").isNotNull())
    runs = b.select(F.col("_start.job_name").alias("job_name"),
                    F.coalesce(F.col("_end.event_type"), F.lit("unfinished")).alias("outcome"))
    g = runs.groupBy("job_name").agg(
        F.count("*").alias("runs"),
        F.count_if(F.col("outcome") == "COMPLETE").alias("completed"),
        F.count_if(F.col("outcome") == "FAIL").alias("failed"),
        F.count_if(F.col("outcome") == "ABORT").alias("aborted"),
        F.count_if(F.col("outcome") == "unfinished").alias("unfinished"))
    finished = F.col("completed") + F.col("failed") + F.col("aborted")
    return g.withColumn("failure_rate",
                        F.when(finished > 0, (F.col("failed") + F.col("aborted")) / finished))


def dataset_edges(events: DataFrame) -> DataFrame:
    """Distinct (src, dst) dataset edges: each input to each output of a COMPLETE event."""
    done = events.where(F.col("event_type") == "COMPLETE")
    ins = done.select(F.explode("inputs").alias("src"), "outputs")
    return ins.select("src", F.explode("outputs").alias("dst")).distinct()


def dataset_writers(events: DataFrame) -> DataFrame:
    """Per dataset written by COMPLETE events: last write, distinct writer jobs and runs."""
    done = events.where(F.col("event_type") == "COMPLETE")
    outs = done.select(F.explode("outputs").alias("dataset"), "event_time", "job_name", "run_id")
    return outs.groupBy("dataset").agg(
        F.max("event_time").alias("last_written_at"),
        F.count_distinct("job_name").alias("writer_jobs"),
        F.count_distinct("run_id").alias("writes"))


def source_datasets(events: DataFrame) -> DataFrame:
    """Datasets read by COMPLETE runs but never written by one: the graph's external inputs."""
    done = events.where(F.col("event_type") == "COMPLETE")
    reads = done.select(F.explode("inputs").alias("dataset"), "job_name", "event_time")
    written = done.select(F.explode("outputs").alias("dataset")).distinct()
    return (reads.join(written, "dataset", "left_anti").groupBy("dataset")
                 .agg(F.count_distinct("job_name").alias("reader_jobs"),
                      F.max("event_time").alias("last_read_at")))


def _settle(df: DataFrame) -> DataFrame:
    """Materialise an iteration's result in the checkpoint folder to cut its lineage."""
    return df.checkpoint(eager=True)


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def upstream_closure(edges: DataFrame) -> DataFrame:
    """All (dataset, upstream, hops) pairs joined by a directed path, with the shortest hops.

    Semi-naive breadth-first search: each round extends only the pairs first
    found in the previous round by one edge and keeps pairs not seen before.
    It stops when a round finds nothing new, after at most the graph's
    diameter rounds; there is no depth limit.
    """
    e = edges.select(F.col("src").alias("mid"), F.col("dst").alias("dataset"))
    frontier = _settle(edges.select(F.col("dst").alias("dataset"), F.col("src").alias("upstream"),
                                    F.lit(1).alias("hops")))
    parts = [frontier]
    hops = 1
    while True:
        hops += 1
        step = (frontier.select(F.col("dataset").alias("mid"), "upstream")
                        .join(e, "mid").select("dataset", "upstream").distinct())
        new = _settle(step.join(_union(parts), ["dataset", "upstream"], "left_anti")
                          .withColumn("hops", F.lit(hops)))
        if new.isEmpty():
            break
        parts.append(new)
        frontier = new
    return _union(parts)


def downstream_of(edges: DataFrame, source: str) -> DataFrame:
    """Datasets reachable from ``source`` by one or more edges, with the shortest hops.

    ``source`` itself appears only when it lies on a cycle.
    """
    e = edges.select(F.col("src").alias("node"), F.col("dst").alias("dataset"))
    frontier = _settle(e.where(F.col("node") == source).select("dataset").distinct()
                        .withColumn("hops", F.lit(1)))
    parts = [frontier]
    hops = 1
    while True:
        hops += 1
        step = frontier.select(F.col("dataset").alias("node")).join(e, "node").select("dataset").distinct()
        new = _settle(step.join(_union(parts), "dataset", "left_anti").withColumn("hops", F.lit(hops)))
        if new.isEmpty():
            break
        parts.append(new)
        frontier = new
    return _union(parts)


def job_dependencies(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(jobs, links): every completed job once, and (job, needs) where a job reads what another has written."""
    done = events.where((F.col("event_type") == "COMPLETE") & F.col("job_name").isNotNull())
    reads = done.select("job_name", F.explode("inputs").alias("dataset")).where("dataset IS NOT NULL").distinct()
    writes = done.select(F.col("job_name").alias("needs"), F.explode("outputs").alias("dataset")).where("dataset IS NOT NULL").distinct()
    return done.select("job_name").distinct(), reads.join(writes, "dataset").select(F.col("job_name").alias("job"), "needs").distinct()


def longest_paths(links: DataFrame, limit_steps: bool = False) -> DataFrame:
    """(job, needs, steps) for all pairs that links (job, needs) join, with the number of links on the longest path.

    Every round joins the paths found so far end to end and so doubles their
    length: a chain of a thousand links takes ten rounds.  ``limit_steps`` counts
    every path as one step, for graphs with circles, whose paths have no longest.
    """
    paths = _settle(links.select("job", "needs", F.lit(1).alias("steps")))
    known = None
    while True:
        onward = paths.select(F.col("job").alias("needs"), F.col("needs").alias("last"), F.col("steps").alias("more"))
        steps = F.lit(1) if limit_steps else F.col("steps") + F.col("more")
        longer = paths.join(onward, "needs").select("job", F.col("last").alias("needs"), steps.alias("steps"))
        paths = _settle(paths.unionByName(longer).groupBy("job", "needs").agg(F.max("steps").alias("steps")))
        now = paths.agg(F.count("*"), F.sum("steps")).first()
        if now == known:
            return paths
        known = now


def rebuild_order(events: DataFrame) -> DataFrame:
    """Stage in which each job must rerun to rebuild all datasets: after every job that it depends on.

    A job depends on those that write what it reads, in any completed run.  Jobs
    that depend on each other in a circle share a stage, and ``cycle`` names the
    circle by its first job; it is NULL for all others.  Stages start at 1.
    """
    jobs, links = job_dependencies(events)
    links = _settle(links.where("job <> needs"))
    reach = longest_paths(links, limit_steps=True)
    back = reach.select(F.col("job").alias("needs"), F.col("needs").alias("job"))
    circles = reach.join(back, ["job", "needs"]).groupBy("job").agg(F.min("needs").alias("cycle"))
    grouped = _settle(jobs.join(circles, jobs["job_name"] == circles["job"], "left")
                          .select("job_name", "cycle", F.coalesce("cycle", "job_name").alias("grp")))

    def group_of(job: str, name: str) -> DataFrame:
        return grouped.select(F.col("job_name").alias(job), F.col("grp").alias(name))

    between = links.join(group_of("job", "a"), "job").join(group_of("needs", "b"), "needs").where("a <> b")
    depth = longest_paths(between.select(F.col("a").alias("job"), F.col("b").alias("needs")).distinct()).groupBy("job").agg(F.max("steps").alias("steps"))
    return (grouped.join(depth, grouped["grp"] == depth["job"], "left")
                   .select("job_name", (F.coalesce("steps", F.lit(0)) + 1).cast("int").alias("stage"), "cycle"))


def completed_runs(events: DataFrame) -> DataFrame:
    """(run_id, begun, ended, job_name, inputs, outputs) of every run that started and then completed.

    The first START and the first COMPLETE count.  Datasets are those of all its
    COMPLETE events, and of several job names the smallest is taken.
    """
    done = F.col("event_type") == "COMPLETE"

    def datasets(column: str):
        return F.array_compact(F.array_distinct(F.flatten(F.collect_set(F.when(done, F.col(column))))))

    runs = events.where("run_id IS NOT NULL").groupBy("run_id").agg(
        F.min(F.when(F.col("event_type") == "START", F.col("event_time"))).alias("begun"),
        F.min(F.when(done, F.col("event_time"))).alias("ended"), F.min(F.when(done, F.col("job_name"))).alias("job_name"),
        datasets("inputs").alias("inputs"), datasets("outputs").alias("outputs"))
    return runs.where("begun <= ended")


def correction_arrivals(events: DataFrame, source: str, corrected_at: str) -> DataFrame:
    """When a correction of ``source`` first reached other datasets, and the job that brought it.

    A run carries the correction if it began when one of its inputs already had
    it; its outputs have it when the run ends.  Each round looks at the datasets
    that the last round's runs wrote, and a run is taken once, so there are as many
    rounds as the longest chain of runs has links.
    """
    runs = _settle(completed_runs(events))
    reads = runs.select("run_id", "begun", F.explode("inputs").alias("dataset"))
    writes = runs.select("run_id", "ended", "job_name", F.explode("outputs").alias("dataset"))
    start = F.to_timestamp(F.lit(corrected_at))
    carriers = _settle(reads.where((F.col("dataset") == source) & (F.col("begun") >= start)).select("run_id").distinct())
    parts = [carriers]
    while not carriers.isEmpty():
        reached = writes.join(carriers, "run_id", "left_semi").groupBy("dataset").agg(F.min("ended").alias("at"))
        next_runs = reads.join(reached, "dataset").where("begun >= at").select("run_id").distinct()
        carriers = _settle(next_runs.join(_union(parts), "run_id", "left_anti"))
        parts.append(carriers)
    first = F.min(F.struct("ended", F.col("job_name").isNull().alias("unnamed"), "job_name"))
    return (writes.join(_union(parts), "run_id", "left_semi").groupBy("dataset").agg(first.alias("first"))
                  .select("dataset", F.col("first.ended").alias("corrected_at"), "first.job_name"))
