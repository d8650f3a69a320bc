"""Forecasting model families fitted per series as Spark jobs.

Spark distributes series, candidate orders and folds; NumPy runs only inside one group, whose
size a stored data set bounds.  Fitted models are ordinary rows (parameters and the short
state needed to forecast), so they can be written, reloaded and applied without refitting.
"""

from pyspark import cloudpickle


def ship_with_tasks(module):
    """Serialize ``module``'s functions by value into each Python task.

    The NumPy numerics then run on executors that do not have this package installed, as
    with a task shipped by ``--py-files``.
    """
    cloudpickle.register_pickle_by_value(module)
    return module


# Beyond this many fit tasks per stage, scheduling costs more than the balance it buys.
MAX_FIT_PARTITIONS = 4096


def spread_groups(df, *keys):
    """Hash-partition a grouped-map input over every core before the fits.

    Adaptive execution sizes partitions by bytes, and a model's input is small in bytes but
    costly in CPU; an explicit partition count keeps the fits from being coalesced into a few
    tasks, and several tasks per core even out groups of unequal cost.  The following groupBy
    reuses this partitioning, so no second shuffle is added.
    """
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    n = max(min(4 * cores, MAX_FIT_PARTITIONS), int(spark.conf.get("spark.sql.shuffle.partitions")))
    return df.repartition(n, *keys)


def materialize(df):
    """Reliable checkpoint under spark.checkpoint.dir: computed once, lineage cut.

    Used where one intermediate feeds several branches of a model job, so the branches do not
    each recompute it, and a lost executor does not send the job back to the raw tables.
    """
    from kubecast.session import checkpoint_dir

    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
