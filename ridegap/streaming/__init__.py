"""Streaming jobs that update stored tables as trip files arrive.

Trips can arrive months late or be dated years ahead, so these jobs do not set a watermark: a single
bad timestamp would cause all subsequent rows to be dropped as late. Streaming state is used only when
bounded by the number of zones. State that grows over time is kept in the stored table instead.
"""
