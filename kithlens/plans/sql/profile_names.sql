SELECT id, name FROM profiles
