"""Streaming jobs that keep warehouse tables up to date.

Trips can arrive weeks late and meter clocks can be years off, so a watermark would drop valid rows.
State that grows with trip volume is therefore kept in partitioned tables rather than in a state
store that could never evict it. Each micro-batch reads only the partitions it touches.
"""
