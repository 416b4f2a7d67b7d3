"""Registry of streaming jobs, keyed by name."""

from lampboard.streaming import hash_map, intake, records, votes
from lampboard.streaming.job import StreamJob

STREAM_JOBS: dict[str, type[StreamJob]] = {
    job.name: job
    for job in (
        records.RecordStream,
        records.BestRecordStream,
        records.GradeStream,
        records.LampUpgradeStream,
        votes.PlayerNameStream,
        votes.NoteCountStream,
        hash_map.HashMapStream,
        intake.HourlyIntakeStream,
        intake.CrawlSessionStream,
    )
}
