"""Batch jobs that maintain warehouse tables. Each job commits its changes in one atomic load."""
