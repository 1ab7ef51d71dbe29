"""The shared folder that jobs write their stored tables and progress into."""

import hashlib
import re

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as named by ``spark.checkpoint.dir``.

    Stored outputs, stream progress and stage markers live below it so that every
    executor sees them and they survive the loss of any machine.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir")
    if configured:
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    raise RuntimeError(
        "No shared folder: set spark.checkpoint.dir (or call setCheckpointDir) to a "
        "location every executor can reach."
    )


#: Changes only when stored tables or progress are laid out in another way.
STATE_FORMAT = 1


def state_root(spark: SparkSession) -> str:
    """Folder of the stored state (outputs, logs, checkpoints) kept by the registered jobs.

    A new version of the library goes on with the state of the last one, unless
    the layout has changed.
    """
    return f"{shared_dir(spark)}/citypulse/format-{STATE_FORMAT}"


def job_dir(spark: SparkSession, job: str, inputs: str) -> str:
    """A stable folder for ``job`` run over input folder ``inputs``.

    The same inputs always map to the same folder, so a rerun replaces or resumes
    the earlier run instead of starting beside it.
    """
    tag = re.sub(r"[^0-9A-Za-z.]+", "_", inputs.rstrip("/").rsplit("/", 1)[-1])[-40:]
    digest = hashlib.sha1(inputs.rstrip("/").encode()).hexdigest()[:10]
    return f"{state_root(spark)}/{job}/{tag}-{digest}"


def materialize(df):
    """Compute ``df`` once into the shared checkpoint folder and cut its lineage.

    Used for small derived tables that several parts of one plan read (a
    dimension joined twice, a series whose moments are also needed), so they
    are not recomputed per use. Files go to the reliable checkpoint folder, so
    the loss of an executor does not lose them.
    """
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir(df.sparkSession))
    return df.checkpoint(eager=True)


def fingerprint(*tables) -> str:
    """Content key of small tables: row count and sum of row hashes of each."""
    from pyspark.sql import functions as F

    parts = []
    for df in tables:
        r = df.agg(F.count(F.lit(1)).alias("n"),
                   F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)")).alias("h")).first()
        parts.append(f"{r['n']}:{r['h']}")
    return hashlib.sha1("|".join(parts).encode()).hexdigest()[:16]


def stored_dimension(spark: SparkSession, name: str, sources, build):
    """A small derived table built once per content of its ``sources`` and reused.

    The table lives in the shared folder under a key computed from the sources'
    contents, so any change to them builds a new table. It is committed through
    an append-only log, so a build that stopped early is simply redone.
    """
    from citypulse.sources.versioned import VersionLog

    log = VersionLog(spark, f"{state_root(spark)}/dimensions/{name}-{fingerprint(*sources)}")
    folder = log.current()
    if folder is None:
        folder = log.new_folder()
        build().write.mode("errorifexists").parquet(folder)
        log.commit(folder)
    return spark.read.parquet(folder)
