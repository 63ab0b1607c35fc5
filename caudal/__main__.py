from caudal.cli import main

main()
