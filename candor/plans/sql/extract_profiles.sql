SELECT uid, fetch_id, unnest(profile) FROM profile_values WHERE is_current
