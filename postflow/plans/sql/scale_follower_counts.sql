SELECT event_id, follower_count, {{scaled_count}} AS followers FROM pin_events
