"""Jobs that keep warehouse tables up to date, with one module per subject area.

Each job takes its inputs, table names and period as arguments. Jobs are idempotent: rerunning one for the same
period produces the same rows. ``varve.cli`` exposes each job as a subcommand.
"""
