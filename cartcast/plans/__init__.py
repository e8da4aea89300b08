"""End-to-end pipelines that connect sources, operators and models through persisted outputs."""
