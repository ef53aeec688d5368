"""Streaming ingestion that assembles raw quote responses into polls for the analyses."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotemill.operators.sequences import (
    group_sum,
    apply_window_steps,
    lag_step,
    running_sum,
)
from quotemill.operators.sizes import in_hot_group
from quotemill.plans.ingest.responses import extract_latest_bars
from quotemill.sources.poll_folder import PollFolder
from quotemill.sources.polls import bar_number, explode_polls, to_polls
from quotemill.sources.tables import PRICE_DATA_TYPE, read_watchlists, stream_table
from quotemill.storage import cached, resolve_output_folder
from quotemill.streaming.carry import MicroBatchState
from quotemill.streaming.runner import (
    CATCH_UP,
    Schedule,
    build_foreach_batch_writer,
    run_streams,
)

PARSED_RESPONSE_SCHEMA = (
    "response_id bigint, poll_id bigint, poller_id bigint, landed_at timestamp_ntz, pos bigint, "
    f"symbol string, bar_time string, price_data {PRICE_DATA_TYPE}"
)


def stream_response_landing(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    complete: bool = True,
) -> DataFrame:
    """Stream raw responses and write each completed request round as a poll, exactly once.

    Returns the landed bars with their raw strings unchanged. Unless the table is ``complete``, each
    poller's last round is deferred to the next run.
    """
    output_dir = resolve_output_folder(spark, "landed-rounds", output_dir)
    responses = stream_table(spark, data_dir, "quote_responses")
    watchlists = read_watchlists(spark, data_dir)
    poll_folder = run_landing(responses, watchlists, output_dir, complete=complete)
    metadata_columns = ["round_id", "poll_id", "poller_id", "landed_at"]
    bars = explode_polls(poll_folder.landed(spark))
    return bars.select(
        *metadata_columns, bar_number(), "symbol", "bar_time", "price_data.*"
    )


def run_landing(
    responses: DataFrame,
    watchlists: DataFrame,
    output_dir: str,
    schedule: Schedule = CATCH_UP,
    complete: bool = False,
) -> PollFolder:
    """Write a stream of responses to the ``polls`` folder. Responses must be in delivery order.

    A round is a poller's consecutive responses with the same ``poll_id``. It ends when that poller
    starts another, or when the stream ends and is ``complete``. Until then, only its latest bars
    are kept in state. Deliveries are named after their micro-batch, so replays are idempotent.
    """
    spark = responses.sparkSession
    poll_folder = PollFolder(f"{output_dir}/polls")
    round_state = MicroBatchState(
        spark, f"{output_dir}/unfinished", PARSED_RESPONSE_SCHEMA
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        parsed_responses = extract_latest_bars(batch_df, watchlists)
        if not poll_folder.has_delivery(spark, f"rest-of-{batch_id - 1}"):
            parsed_responses = parsed_responses.unionByName(
                round_state.before(batch_id)
            )
        with cached(parsed_responses), cached(
            _assign_rounds(parsed_responses)
        ) as with_rounds:
            poll_folder.deliver(
                _responses_to_polls(with_rounds.filter("round_no < rounds")),
                f"batch-{batch_id}",
            )
            round_state.save(with_rounds.filter("round_no = rounds"), batch_id)

    run_streams(
        output_dir,
        schedule,
        landing=build_foreach_batch_writer(responses, process_batch),
    )
    if complete:
        final_polls = _responses_to_polls(
            round_state.latest().withColumn("round_no", F.lit(1))
        )
        poll_folder.deliver(final_polls, f"rest-of-{round_state.last_batch()}")
    return poll_folder


def _assign_rounds(responses: DataFrame) -> DataFrame:
    """Add a 1-based ``round_no`` per poller, and the poller's total round count as ``rounds``."""
    window_args = ["poller_id"], ["landed_at", "response_id"]
    is_hot_key = in_hot_group(responses, "poller_id")
    responses = apply_window_steps(
        responses, *window_args, {"poll_before": lag_step("poll_id")}, is_hot_key
    )
    responses = responses.withColumn(
        "opens", F.expr("int(poll_before IS DISTINCT FROM poll_id)")
    )
    round_steps = {"round_no": running_sum("opens"), "rounds": group_sum("opens")}
    return apply_window_steps(responses, *window_args, round_steps, is_hot_key)


def _responses_to_polls(responses: DataFrame) -> DataFrame:
    round_id = F.min("response_id").over(Window.partitionBy("poller_id", "round_no"))
    return to_polls(responses.withColumn("round_id", round_id), "round_id")
