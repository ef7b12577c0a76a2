SELECT * FROM chunks WHERE departments = 'HR'
