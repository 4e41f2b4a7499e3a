SELECT * FROM story_snapshots
WHERE polled_at >= {{AS_OF}} - INTERVAL 24 HOUR AND polled_at <= {{AS_OF}}
