SELECT id, name FROM profiles SEMI JOIN (FROM access_log WHERE access_time <= 129600) ON by_who = id
