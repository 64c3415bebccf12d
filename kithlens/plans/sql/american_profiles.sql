SELECT * FROM profiles WHERE nationality = 'American'
