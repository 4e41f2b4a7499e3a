SELECT * FROM story_snapshots
WHERE polled_at <= {{AS_OF}}
QUALIFY row_number() OVER (PARTITION BY story_id ORDER BY polled_at DESC, poll_id DESC) = 1
