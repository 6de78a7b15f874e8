"""Dense, convolutional and recurrent networks, trained in parallel over shards and scored in Arrow batches."""
