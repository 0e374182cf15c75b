"""Reading a stream of many small raw files. The test data is synthetic."""

from edgeloom.sources.delimited import DelimitedFiles
from edgeloom.sources.raw_folder import RawFolder
from tests.helpers import bag, write_files

OPEN_COST_CONF_KEY = "spark.sql.files.openCostInBytes"


def test_explicit_paths_are_listed_and_read_with_many_files_per_task(spark, tmp_path):
    sc = spark.sparkContext
    original_open_cost = spark.conf.get(OPEN_COST_CONF_KEY)
    num_files = 100 * sc.defaultParallelism
    root = write_files(
        tmp_path, {f"{i}/person.txt": f"id\np{i}\n" for i in range(num_files)}
    )
    raw_folder = RawFolder(root, RawFolder.discover(spark, root).files)
    sc.setLocalProperty("spark.jobGroup.id", "small files")
    try:
        df = DelimitedFiles(raw_folder).rows(["id"])
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)

    tracker = sc.statusTracker()
    stages = [
        stage
        for job in tracker.getJobIdsForGroup("small files")
        for stage in tracker.getJobInfo(job).stageIds
    ]
    assert (
        max(info.numTasks for info in map(tracker.getStageInfo, stages) if info)
        <= 2 * sc.defaultParallelism
    )
    assert bag(df) == bag((f"p{i}",) for i in range(num_files))
    assert spark.conf.get(OPEN_COST_CONF_KEY) == original_open_cost
