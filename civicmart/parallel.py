"""Submitting independent Spark jobs together."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor


def run_concurrently(steps: dict) -> dict:
    """Run independent steps on threads; each submits its own Spark jobs,
    which share the cluster.  Results come back by name; the first failure
    is raised once every step has ended."""
    with ThreadPoolExecutor(max_workers=max(1, len(steps))) as pool:
        futures = {name: pool.submit(step) for name, step in steps.items()}
        return {name: f.result() for name, f in futures.items()}
