"""Test shuffle routing: correct delivery, and batching when buckets outnumber a sender's entries."""

import numpy as np

from cartwheel.llm import tasks
from cartwheel.llm.arrays import mix64, assign_hash_buckets, unpack
from cartwheel.llm.routing import Route


def test_entries_stay_batched_when_routed_to_many_buckets(spark):
    num_buckets = 20_000
    num_senders = 300
    entries_per_sender = 4_000
    route = Route.to("bucket", num_buckets, "numbers")

    def route_batches(batches):
        for batch in batches:
            for sender_id in batch["id"].to_pylist():
                numbers = np.arange(
                    sender_id * entries_per_sender, (sender_id + 1) * entries_per_sender
                )
                yield route.send(
                    assign_hash_buckets(mix64(numbers), num_buckets),
                    sender_id % 3,
                    numbers=numbers,
                )

    routed_df = tasks.map_batches(spark.range(num_senders), route_batches, route.schema)
    delivered = route.deliver(routed_df).toArrow()
    numbers, offsets = unpack(delivered["numbers"], np.int64)
    actual_buckets = np.repeat(delivered["bucket"].to_numpy(), np.diff(offsets))
    assert np.array_equal(np.sort(numbers), np.arange(num_senders * entries_per_sender))
    assert np.array_equal(
        actual_buckets, assign_hash_buckets(mix64(numbers), num_buckets)
    )
    assert (
        max(routed_df.count(), len(delivered)) <= num_senders * entries_per_sender / 20
    )


def test_load_is_balanced_across_intermediate_buckets():
    route = Route.to("bucket", 200 * 200, "numbers")
    buckets = np.arange(600, 800)
    intermediate_buckets = [
        route.send(buckets, sender_id, numbers=buckets)["bucket"].item()
        for sender_id in range(1_000)
    ]
    assert sorted(intermediate_buckets) == np.repeat(buckets, 5).tolist()


def test_small_bucket_count_skips_second_shuffle(spark):
    routed_df = spark.range(0)
    assert Route.to("bucket", 1_000, "numbers").deliver(routed_df) is routed_df
