SELECT channel_id, channel_name, line_count FROM channels
