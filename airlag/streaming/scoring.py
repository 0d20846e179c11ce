"""Score a stream of planned flights."""

from airlag.conventions import ROW_ID
from airlag.learning.model import DelayModel
from airlag.sources import schemas
from airlag.sources.outputs import OutputFolder
from airlag.sources.tables import stream_table
from airlag.streaming.job import DEFAULT_TRIGGER, Pace, StreamingJob, start_appending


def start_scoring(
    planned_dir: str,
    model_folder: OutputFolder,
    output: OutputFolder,
    trigger: Pace = DEFAULT_TRIGGER,
) -> StreamingJob:
    """Stream planned flights from a directory of Parquet files and append their scores to ``flight_scores``.

    The saved model must not be replaced while the job runs.
    """
    model = DelayModel.load(model_folder)
    planned_flights = stream_table(
        output.spark, planned_dir, schemas.PLANNED_FLIGHTS, trigger.limit
    )
    scores = model.score_planned(planned_flights).select(
        ROW_ID, "route", "probability", "prediction"
    )
    return start_appending(scores, output, "flight_scores", trigger)
