SELECT name, hobby FROM profiles WHERE nationality = 'American'
