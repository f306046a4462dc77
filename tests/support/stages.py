"""Helpers to collect Spark stage metrics for an action."""

from __future__ import annotations


def stages_run_by(spark, action) -> list:
    """Run ``action`` and return the last attempt of each stage in the jobs it triggered.

    In a long session, Spark evicts skipped stages from the status store immediately.
    All other stages must still be present.
    """
    context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    first_job_id = context.dagScheduler().nextJobId()
    action()
    context.listenerBus().waitUntilEmpty()
    status_store, stages = context.statusStore(), {}
    for job_id in range(first_job_id, context.dagScheduler().nextJobId()):
        retained_stage_ids = filter(
            tracker.getStageInfo, tracker.getJobInfo(job_id).stageIds
        )
        job_stages = {
            stage_id: status_store.lastStageAttempt(stage_id)
            for stage_id in retained_stage_ids
        }
        completed_count = sum(
            stage.status().name() == "COMPLETE" for stage in job_stages.values()
        )
        assert completed_count >= status_store.job(job_id).numCompletedStages()
        stages |= job_stages
    return list(stages.values())


def rows_shuffled_by(spark, action) -> int:
    return sum(stage.shuffleWriteRecords() for stage in stages_run_by(spark, action))
