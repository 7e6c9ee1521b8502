"""Inputs: stored tables, the landed feed as a batch or a stream, and page fetching."""
